"""Source table schemas, and helpers to validate DataFrames and conform them to a schema."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    rint,
    when,
)

from shelfprice.functions.numbers import parse_double

Columns = Mapping[str, str]

# Stock file columns. Some numeric fields arrive as free text and are parsed downstream.
STOCK_VALUES_SCHEMA = {
    "item": "string",
    "item_name": "string",
    "location": "bigint",
    "format_desc": "string",
    "region": "string",
    "division_name": "string",
    "department_name": "string",
    "section_name": "string",
    "subclass": "string",
    "avg_daily_sales_365": "double",
    "avg_daily_sales_13wk": "double",
    "yesterday_sales": "double",
    "unique_customer": "double",
    "top300_kvi": "string",
    "lasted_price": "double",
    "doh": "string",
    "expected_doh": "string",
    "avail_stock_volume": "double",
    "soh_on_order_qty": "double",
    "shelflifedur": "string",
    "perishable_flag": "string",
    "provision_status": "string",
    "incident_zoh": "string",
    "forecast_next_7_days": "double",
    "avail_stock_cost_value": "double",
}
STOCK_SCHEMA = {"row_no": "bigint", **STOCK_VALUES_SCHEMA}
TYPED_STOCK_SCHEMA = STOCK_SCHEMA | dict.fromkeys(
    ["doh", "expected_doh", "shelflifedur", "incident_zoh"], "double"
)
STOCK_UPDATES_SCHEMA = {
    "update_id": "bigint",
    "changed_at": "timestamp_ntz",
    "is_delete": "boolean",
    **STOCK_VALUES_SCHEMA,
}
STOCK_HISTORY_SCHEMA = {
    "count_id": "bigint",
    "item": "string",
    "location": "bigint",
    "counted_on": "date",
    "stock_qty": "int",
    "shelf_price": "double",
}
TILL_LINES_SCHEMA = {
    "transaction_uid": "string",
    "line_no": "int",
    "tpnd": "string",
    "store_id": "bigint",
    "sold_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
    "channel": "string",
    "customer_id": "bigint",
    "cc_flag": "string",
    "quantity": "int",
    "discount_amt": "double",
    "total_net_spend_amt": "double",
}
ELASTICITIES_SCHEMA = {
    "tpnd": "string",
    "store_cluster_id": "bigint",
    "elasticity_coeff": "double",
}
ELASTICITY_FEED_SCHEMA = {"row_no": "bigint", **ELASTICITIES_SCHEMA}
CLUSTERS_SCHEMA = {
    "store_id": "bigint",
    "store_cluster_id": "bigint",
    "format_desc": "string",
    "region": "string",
}
CATALOG_SCHEMA = {
    "item": "string",
    "item_name": "string",
    "brand": "string",
    "private_label": "boolean",
    "division_name": "string",
    "department_name": "string",
    "section_name": "string",
    "subclass": "string",
    "pack": "struct<amount: double, unit: string>",
    "attributes": "array<string>",
    "launched_on": "date",
}
COMPETITOR_PRICES_SCHEMA = {
    "observation_id": "bigint",
    "competitor": "string",
    "item": "string",
    "region": "string",
    "observed_at": "timestamp_ntz",
    "price": "double",
}
COMPETITOR_WEIGHTS_SCHEMA = {
    "competitor": "string",
    "division_name": "string",
    "region": "string",
    "sensitivity": "double",
}
PRICE_OVERRIDES_SCHEMA = {
    "override_id": "bigint",
    "item": "string",
    "location": "bigint",
    "override_price": "double",
    "valid_from": "date",
    "valid_to": "date",
    "entered_at": "timestamp_ntz",
    "note": "string",
}
STORE_PROFILES_SCHEMA = {
    "store_id": "bigint",
    "median_income": "double",
    "family_share": "double",
    "population_density": "double",
    "pilot_group": "string",
}
ONLINE_SIGNALS_SCHEMA = {
    "item": "string",
    "signal_date": "date",
    "search_rank": "int",
    "impressions": "bigint",
    "click_throughs": "bigint",
    "review_stars": "array<int>",
}
RECALL_SURVEY_SCHEMA = {
    "response_id": "bigint",
    "item": "string",
    "store_id": "bigint",
    "asked_on": "date",
    "shelf_price": "double",
    "recalled_price": "double",
    "compares": "boolean",
}
ROLE_LABELS_SCHEMA = {"label_id": "bigint", "item": "string", "role": "string"}


def to_ddl(schema: Columns) -> str:
    """Format the schema as a Spark DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def find_missing_columns(header: Iterable[str], required: Iterable[str]) -> list[str]:
    """Return the required columns missing from a header, ignoring its case and padding."""
    present = {name.strip().lower() for name in header}
    return [name for name in dict.fromkeys(required) if name not in present]


def require_header_columns(
    header: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise a ValueError listing any required columns missing from the header."""
    if missing := find_missing_columns(header, required):
        raise ValueError(f"{source} lacks required columns: {', '.join(missing)}")


def require_columns(df: DataFrame, required: Iterable[str], source: str) -> None:
    """Raise a ValueError listing any required columns missing from ``df``, ignoring case."""
    require_header_columns(df.columns, required, source)


def normalize_column_names(df: DataFrame, schema: Columns) -> DataFrame:
    """Trim and lowercase the names of columns that match the schema."""
    normalized = {name: name.strip().lower() for name in df.columns}
    names = [
        normalized[name] if normalized[name] in schema else name for name in df.columns
    ]
    return df if names == df.columns else df.toDF(*names)


def _cast_column(df: DataFrame, name: str, dtype: str) -> Column:
    if dtype == "double":
        return parse_double(df, name)
    if dtype in ("int", "bigint") and dict(df.dtypes)[name] not in ("int", "bigint"):
        # Spreadsheets export integers as "2.0". Try a direct cast first to preserve precision.
        value = parse_double(df, name)
        integer_value = when(value == rint(value), value.try_cast(dtype))
        return coalesce(col(name).cast("string").try_cast(dtype), integer_value)
    return col(name).try_cast(dtype)


def cast_to_schema(df: DataFrame, schema: Columns) -> DataFrame:
    """Cast schema columns by name, with invalid values as null. Other columns are unchanged."""
    return df.withColumns(
        {
            name: _cast_column(df, name, schema[name])
            for name in df.columns
            if name in schema
        }
    )


def among(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the named columns that exist in ``df``, ignoring duplicate names."""
    present = set(df.columns)
    return df.select(*[name for name in dict.fromkeys(names) if name in present])


def select_schema_columns(df: DataFrame, schema: Columns) -> DataFrame:
    """Select the schema's columns in order, filling missing ones with null."""
    nulls = {
        n: lit(None).cast(dtype) for n, dtype in schema.items() if n not in df.columns
    }
    return df.withColumns(nulls).select(*schema)


def _normalize_input(
    df: DataFrame, schema: Columns, required: Iterable[str], source: str
) -> DataFrame:
    df = normalize_column_names(df, schema)
    require_columns(df, required, source)
    mismatched = {
        n: schema[n] for n, dtype in df.dtypes if schema.get(n, dtype) != dtype
    }
    return cast_to_schema(df, mismatched) if mismatched else df


def normalize_stock(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Normalize stock column names and types, adding ``row_no`` in input order if missing."""
    df = _normalize_input(df, STOCK_SCHEMA, required, "The stock table")
    if "row_no" in df.columns:
        return df
    return df.select(monotonically_increasing_id().alias("row_no"), "*")


def normalize_till(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Normalize transaction log column names and types."""
    return _normalize_input(df, TILL_LINES_SCHEMA, required, "The transaction log")
