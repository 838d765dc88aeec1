"""Small retail chain datasets for tests. All rows are synthetic; corrupt rows are intentional."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelfprice.sources import schemas

TABLE_SCHEMAS = {
    "stock_snapshot": schemas.STOCK_SCHEMA,
    "stock_updates": schemas.STOCK_UPDATES_SCHEMA,
    "stock_history": schemas.STOCK_HISTORY_SCHEMA,
    "till_lines": schemas.TILL_LINES_SCHEMA,
    "elasticity_feed": schemas.ELASTICITY_FEED_SCHEMA,
    "saved_clusters": schemas.CLUSTERS_SCHEMA,
    "product_catalog": schemas.CATALOG_SCHEMA,
    "competitor_prices": schemas.COMPETITOR_PRICES_SCHEMA,
    "competitor_weights": schemas.COMPETITOR_WEIGHTS_SCHEMA,
    "price_overrides": schemas.PRICE_OVERRIDES_SCHEMA,
    "store_profiles": schemas.STORE_PROFILES_SCHEMA,
    "online_signals": schemas.ONLINE_SIGNALS_SCHEMA,
    "price_recall_survey": schemas.RECALL_SURVEY_SCHEMA,
    "item_role_labels": schemas.ROLE_LABELS_SCHEMA,
}
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<int>": pa.list_(pa.int32()),
    schemas.CATALOG_SCHEMA["pack"]: pa.struct(
        {"amount": pa.float64(), "unit": pa.string()}
    ),
}

# A stock row that triggers no rules, and a regular sale of the same item.
DEFAULT_STOCK_ROW = {
    "item": "A",
    "item_name": "Oat biscuits",
    "location": 1,
    "format_desc": "SUPERMARKET",
    "region": "North",
    "subclass": "biscuits",
    "avg_daily_sales_365": 10.0,
    "avg_daily_sales_13wk": 10.0,
    "unique_customer": 40.0,
    "top300_kvi": "N",
    "lasted_price": 100.0,
    "doh": "20",
    "expected_doh": "30",
    "avail_stock_volume": 100.0,
    "soh_on_order_qty": 0.0,
    "shelflifedur": "7",
    "perishable_flag": "N",
    "provision_status": "Current",
    "incident_zoh": "0",
    "avail_stock_cost_value": 60.0,
}
DEFAULT_SALE_ROW = {
    "transaction_uid": "B1",
    "line_no": 1,
    "tpnd": "A",
    "store_id": 1,
    "sold_at": datetime(2026, 1, 7, 12),
    "received_at": datetime(2026, 1, 7, 13),
    "channel": "store",
    "cc_flag": "cc",
    "quantity": 1,
    "discount_amt": 0.0,
    "total_net_spend_amt": 100.0,
}


def _to_arrow_table(columns: schemas.Columns, rows) -> pa.Table:
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    records = [
        r if isinstance(r, dict) else dict(zip(columns, r, strict=False)) for r in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(spark: SparkSession, columns: schemas.Columns, rows) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries. Missing fields are null."""
    return spark.createDataFrame(
        _to_arrow_table(columns, rows), schemas.to_ddl(columns)
    )


def stock(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Create a stock DataFrame with one default row per dict of overrides, numbered from 1."""
    rows = [
        DEFAULT_STOCK_ROW | {"row_no": n} | override
        for n, override in enumerate(overrides, start=1)
    ]
    return create_df(spark, schemas.STOCK_SCHEMA, rows)


def till(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Create a till lines DataFrame with one default sale per dict of overrides."""
    return create_df(
        spark,
        schemas.TILL_LINES_SCHEMA,
        [DEFAULT_SALE_ROW | override for override in overrides],
    )


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, columns in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(columns, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


ITEMS = ["7", "007", "7 ", "", "é", "￮", "\U0001f34e", *(f"I{n}" for n in range(53))]
STORES = [5, 0, -3, *range(10, 21)]
REGIONS = ["North", "South", ""]
DIVISIONS = ["FOOD", "HOME", ""]
SUBCLASSES = ["tea", "Tea", "", "soap"]
COMPETITORS = ["Alda", "Berg", "alda"]
TAGS = ["tin", " TIN ", "box", "red", "big", "eco", "new", "Été", "", None]

# Several of these fall exactly on the boundary of another price's sibling band.
PRICES = [
    100,
    115,
    85,
    20,
    23,
    17,
    2,
    2.3,
    1.7,
    1,
    1.15,
    0.85,
    0.3,
    0.15,
    0.004,
    0,
    -0.1,
    -1,
]
RAW_NUMERIC_STRINGS = [
    "3",
    "7",
    " 12 ",
    "30",
    "45",
    "46.0",
    "6e1",
    "+90",
    "0",
    "-2",
    "n/a",
    "1,200",
    "9d",
    "",
]
START = datetime(2025, 11, 19)
SEASON_END = datetime(2026, 3, 8)


class _DirtyDataGenerator(random.Random):
    """Generates random data skewed toward a hot value, with nulls and NaNs injected."""

    def hot(self, values: list):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def moment(self, days: int = 140) -> datetime:
        return START + timedelta(hours=12 * self.randrange(2 * days))

    def spoil(self, row: dict, **fixed_fields) -> dict:
        def maybe_corrupt(value):
            if self.random() < 0.03:
                return None
            return (
                math.nan if isinstance(value, float) and self.random() < 0.03 else value
            )

        return {
            name: maybe_corrupt(value) for name, value in row.items()
        } | fixed_fields

    def repeat_some(self, rows: list[dict]) -> list[dict]:
        return rows + self.sample(rows, len(rows) // 15)

    def stock_values(self) -> dict:
        item = self.hot(ITEMS)
        row = DEFAULT_STOCK_ROW | {
            "item": item,
            "item_name": self.choice(['a "b", c\\', "two\nlines ", "", "NA", "чай"]),
            "location": self.hot(STORES),
            "format_desc": self.choice(["HYPERMARKET", "MINI SUPERMARKET", "Express"]),
            "region": self.hot(REGIONS),
            "division_name": self.choice(DIVISIONS),
            "department_name": self.choice("ab"),
            "section_name": self.choice("xy"),
            "subclass": self.hot(SUBCLASSES),
            "avg_daily_sales_365": float(self.choice([0, 1, 4, 10, 20, -2])),
            "avg_daily_sales_13wk": self.choice([0.0, 0.85, 3.4, 8.5, 25.0]),
            "unique_customer": float(self.randrange(50)),
            "top300_kvi": self.choice(["Y", "y", " Y", "N"]) if item < "I2" else "N",
            "lasted_price": float(self.choice(PRICES)),
            "doh": self.choice(RAW_NUMERIC_STRINGS),
            "avail_stock_volume": float(self.choice([0, 5, 80, 2000, -1])),
            "soh_on_order_qty": float(self.choice([0, 12])),
            "avail_stock_cost_value": self.choice(PRICES) * 0.75,
        }
        # Most items are never marked down, so they remain available as siblings for those that are.
        if item < "I25":
            row |= {
                "expected_doh": self.hot(["50", *RAW_NUMERIC_STRINGS]),
                "shelflifedur": self.choice(RAW_NUMERIC_STRINGS),
                "perishable_flag": self.choice(
                    ["1", " Y\t", "true", "y", "TRUE", "N", "N"]
                ),
                "provision_status": self.hot(
                    ["Current", "DISCONTINUED", "discontinue "]
                ),
                "incident_zoh": self.hot(["0", "0.0", "1", " 1e0", "Y", "2"]),
            }
        return row

    def basket(self, basket_id: int) -> list[dict]:
        sold_at = (
            self.moment()
            if basket_id > 2
            else START - timedelta(days=120 * (basket_id + 1))
        )
        basket_fields = {
            "transaction_uid": "stuck" if self.random() < 0.2 else f"B{basket_id}",
            "store_id": self.hot([*STORES[:-1], 99]),
            "sold_at": sold_at,
            "channel": self.hot(["store", "web", "app"]),
            "customer_id": self.hot(list(range(30))),
            "cc_flag": self.choice(["cc", "cc", "CC", "no"]),
        }
        received_at = sold_at + timedelta(hours=self.choice([0, 0, 1, 24, 25, 24 * 60]))
        in_season_items = (
            [*ITEMS[:-5], "unknown"] if sold_at < SEASON_END else ITEMS[:6]
        )
        lines = []
        for line_no in range(self.randint(1, 7)):
            quantity = self.choice([1, 1, 2, 3, 10, 0, -1])
            line = basket_fields | {
                "line_no": line_no,
                "tpnd": self.hot(
                    self.choice([ITEMS[:6], in_season_items[:30], in_season_items])
                ),
                "quantity": quantity,
                "discount_amt": self.choice([0.0, 0.0, 1.5, 1.5, -1.0]),
                "total_net_spend_amt": quantity
                * self.choice([2.0, 2.25, 9.5, 10.0, 0.0]),
            }
            lines.append(self.spoil(line, received_at=received_at))
        return lines


def generate_dirty_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate every table with hot keys, duplicates, ties, nulls, NaNs and boundary values."""
    generator = _DirtyDataGenerator(seed)
    skewed_choice = generator.hot
    choice = generator.choice
    corrupt = generator.spoil
    validity_dates = [None, date(2026, 3, 31), date(2026, 4, 1), date(2026, 4, 2)]

    def make_stock_update(n: int) -> dict:
        is_delete = generator.random() < 0.2
        return corrupt(
            generator.stock_values(),
            update_id=n,
            changed_at=generator.moment(3),
            is_delete=is_delete,
        )

    def make_stock_count(n: int) -> dict:
        row = {"item": skewed_choice(ITEMS[:5]), "location": skewed_choice(STORES[:3])}
        row |= {
            "counted_on": generator.moment().date(),
            "stock_qty": choice([4, 9, 0, -1]),
        }
        return corrupt(
            row | {"shelf_price": skewed_choice([2.0, 1.5, 3.0, 0.0])}, count_id=n
        )

    def make_product(item: str) -> dict:
        pack = corrupt(
            {
                "amount": choice([100.0, 90.0, 250.0, 0.0]),
                "unit": skewed_choice(["g", "ml"]),
            }
        )
        row = {
            "private_label": generator.random() < 0.4,
            "division_name": choice(DIVISIONS),
        }
        row |= {
            "section_name": choice(["x", "y", None]),
            "subclass": skewed_choice(SUBCLASSES),
        }
        tags = generator.choices(TAGS, k=generator.randrange(8))
        return corrupt(row | {"pack": pack, "attributes": tags}, item=item)

    def make_competitor_price(n: int) -> dict:
        row = {
            "competitor": skewed_choice(COMPETITORS),
            "item": skewed_choice(ITEMS[:12]),
            "region": skewed_choice(REGIONS),
        }
        row["price"] = float(choice(PRICES))
        return corrupt(row, observation_id=n, observed_at=generator.moment())

    def make_competitor_weight(competitor: str, division: str, region: str) -> dict:
        row = {"sensitivity": choice([0.0, 0.25, 1.0])}
        return corrupt(
            row, competitor=competitor, division_name=division, region=region
        )

    def make_price_override(n: int) -> dict:
        row = {"item": skewed_choice(ITEMS), "location": skewed_choice([None, *STORES])}
        row |= {
            "valid_from": choice(validity_dates),
            "valid_to": choice(validity_dates),
        }
        row["override_price"] = float(choice(PRICES))
        return corrupt(row, override_id=n, entered_at=generator.moment(1))

    def make_elasticity(n: int) -> dict:
        row = {
            "tpnd": skewed_choice(ITEMS),
            "store_cluster_id": choice([-1, 0, 2, 7, 8]),
        }
        return corrupt(
            row | {"elasticity_coeff": choice([-6.0, -2.5, -0.4, 0.0, 2.0])}, row_no=n
        )

    def make_store_profile(store: int) -> dict:
        row = {
            "median_income": generator.uniform(2e4, 9e4),
            "family_share": generator.random(),
        }
        row |= {"population_density": choice([0.0, 50.0, 900.0, 12000.0])}
        row["pilot_group"] = ["pilot", "control", "Pilot"][store % 3]
        return corrupt(row, store_id=store)

    def make_online_signal() -> dict:
        row = {"item": skewed_choice(ITEMS), "search_rank": generator.randint(1, 400)}
        row |= {
            "impressions": choice([0, 10, 500]),
            "click_throughs": choice([0, 1, 5]),
        }
        return corrupt(
            row
            | {
                "review_stars": generator.choices(
                    [1, 4, 5, 0, 6, None], k=choice([0, 3])
                )
            }
        )

    def make_survey_response(n: int) -> dict:
        row = {
            "item": skewed_choice(ITEMS),
            "store_id": skewed_choice(STORES),
            "compares": choice([True, False]),
        }
        row |= {
            "shelf_price": choice([10.0, 0.0]),
            "recalled_price": choice([9.0, 10.5, 1000.0]),
        }
        return corrupt(row, response_id=n)

    def make_role_label(n: int) -> dict:
        role = choice(["impulse", " Everyday", "destination", "unsure"])
        return corrupt({"item": skewed_choice(ITEMS), "role": role}, label_id=n)

    return {
        "stock_snapshot": [
            corrupt(generator.stock_values(), row_no=n)
            for n in generator.sample(range(900), 900)
        ],
        "stock_updates": generator.repeat_some(
            [make_stock_update(n) for n in range(300)]
        ),
        "stock_history": [make_stock_count(n) for n in range(600)],
        "till_lines": generator.repeat_some(
            [line for n in range(1800) for line in generator.basket(n)]
        ),
        "elasticity_feed": [make_elasticity(n) for n in range(400)],
        "saved_clusters": [
            {
                "store_id": store,
                "store_cluster_id": choice([0, 2, 7]),
                "region": skewed_choice(REGIONS),
            }
            for store in [*STORES[:10], 77]
        ],
        "product_catalog": [make_product(item) for item in [*ITEMS[:-2], "unstocked"]],
        "competitor_prices": generator.repeat_some(
            [make_competitor_price(n) for n in range(1200)]
        ),
        "competitor_weights": [
            make_competitor_weight(competitor, division, region)
            for competitor in COMPETITORS
            for division in DIVISIONS
            for region in REGIONS
        ],
        "price_overrides": [make_price_override(n) for n in range(200)],
        "store_profiles": [make_store_profile(store) for store in [*STORES, 77]],
        "online_signals": generator.repeat_some(
            [make_online_signal() for _ in range(300)]
        ),
        "price_recall_survey": generator.repeat_some(
            [make_survey_response(n) for n in range(300)]
        ),
        "item_role_labels": [make_role_label(n) for n in range(100)],
    }
