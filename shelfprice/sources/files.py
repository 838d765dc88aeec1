"""Input file readers that resolve columns by name, and output writers."""

from collections.abc import Callable, Collection
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from shelfprice.sources import schemas
from shelfprice.sources.delimited import csv_layouts, read_csv
from shelfprice.sources.folders import Folder
from shelfprice.sources.numbering import PLACE, numbered, with_place
from shelfprice.workspace import new_scratch_path

# RFC 4180: include a header, escape quotes by doubling them, and preserve whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Input columns required for pricing.
STOCK_REQUIRED = (
    "item",
    "location",
    "format_desc",
    "region",
    "subclass",
    "avg_daily_sales_365",
    "avg_daily_sales_13wk",
    "unique_customer",
    "top300_kvi",
    "lasted_price",
    "doh",
    "expected_doh",
    "avail_stock_volume",
    "soh_on_order_qty",
    "shelflifedur",
    "avail_stock_cost_value",
)
TILL_REQUIRED = (
    "transaction_uid",
    "tpnd",
    "store_id",
    "cc_flag",
    "discount_amt",
    "total_net_spend_amt",
)


def is_parquet(path: str) -> bool:
    """Return whether the path ends in ``.parquet``. Any other path is treated as CSV."""
    return str(path).rstrip("/").endswith(".parquet")


def read_file(
    spark: SparkSession,
    path: str,
    schema: schemas.Columns,
    required: Collection[str],
    wanted: Collection[str] | None = None,
    per_row: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Read a CSV or Parquet file or directory, matching column names case-insensitively.

    Columns in ``schema`` are cast, with invalid values set to null, and others pass through. If
    ``wanted`` is given, only those and the required columns are kept. If the schema has ``row_no``
    and the files do not, it is derived from each row's position in the files.

    The result is cheap to rescan: Parquet is read in place, and CSV is parsed once into a
    scratch table. ``per_row`` may add or modify columns before they are written there.
    """
    path = str(path)

    def apply_schema(raw_df: DataFrame) -> DataFrame:
        df = schemas.normalize_column_names(raw_df, schema)
        if wanted is not None:
            keep_columns = {"row_no", *required, *wanted}
            df = df.drop(
                *[
                    c
                    for c in df.columns
                    if c not in keep_columns and not c.startswith("_")
                ]
            )
        return per_row(schemas.cast_to_schema(df, schema))

    parquet_df = read_saved(spark, path) if is_parquet(path) else None
    layouts = {} if parquet_df else csv_layouts(spark, path)
    headers = (
        [parquet_df.columns]
        if parquet_df
        else [layout.names for layout in layouts] or [()]
    )
    for header in headers:
        schemas.require_header_columns(header, required, path)
    df = (
        apply_schema(with_place(parquet_df))
        if parquet_df
        else read_csv(spark, layouts, apply_schema)
    )
    if "row_no" in schema and any(
        schemas.find_missing_columns(header, ["row_no"]) for header in headers
    ):
        return numbered(df.drop("row_no"))
    return df.drop(*PLACE)


def read_stock(
    spark: SparkSession, path: str, required: Collection[str] = STOCK_REQUIRED
) -> DataFrame:
    """Read all columns of the stock file, with the types the pricing stages expect."""
    return read_file(spark, path, schemas.STOCK_SCHEMA, required)


def read_numeric_stock(
    spark: SparkSession,
    path: str,
    required: Collection[str],
    wanted: Collection[str] = (),
) -> DataFrame:
    """Read the required and ``wanted`` stock columns, casting measures to double."""
    return read_file(spark, path, schemas.TYPED_STOCK_SCHEMA, required, wanted)


def read_typed_stock(spark: SparkSession, path: str) -> DataFrame:
    """Read exactly the stock schema's columns, with measures as doubles and no defaults applied."""
    df = read_numeric_stock(spark, path, STOCK_REQUIRED, schemas.TYPED_STOCK_SCHEMA)
    return schemas.select_schema_columns(df, schemas.TYPED_STOCK_SCHEMA)


def read_till(
    spark: SparkSession,
    path: str,
    required: Collection[str] = TILL_REQUIRED,
    wanted: Collection[str] | None = None,
) -> DataFrame:
    """Read the transaction log and cast it to its schema."""
    return read_file(spark, path, schemas.TILL_LINES_SCHEMA, required, wanted)


def read_clusters(spark: SparkSession, path: str) -> DataFrame:
    """Read saved store cluster assignments, which are always Parquet."""
    df = schemas.normalize_column_names(
        read_saved(spark, path), schemas.CLUSTERS_SCHEMA
    )
    schemas.require_columns(df, ["store_id", "store_cluster_id"], str(path))
    return schemas.cast_to_schema(df, schemas.CLUSTERS_SCHEMA)


def read_elasticity_feed(spark: SparkSession, path: str | None) -> DataFrame:
    """Read the optional elasticity feed. The result is empty if the path is unset or not found."""
    if path:
        try:
            return read_file(
                spark, path, schemas.ELASTICITY_FEED_SCHEMA, schemas.ELASTICITIES_SCHEMA
            )
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    return empty_table(spark, schemas.ELASTICITY_FEED_SCHEMA)


def empty_table(spark: SparkSession, schema: schemas.Columns) -> DataFrame:
    """Create an empty DataFrame that Spark can optimize out of a plan."""
    return schemas.select_schema_columns(spark.range(0).limit(0), schema)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of CSV files with headers that round-trip through ``read_file``."""
    df.write.options(
        **_CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).csv(path)


def _get_runs_folder(target: Folder) -> Folder:
    return target.sibling(f"_{target.name}.runs")


def _write_and_swap(writer: DataFrameWriter, target: Folder) -> None:
    run_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid4().hex[:8]}"
    staging, backup = (
        _get_runs_folder(target).child(f"{prefix}-{run_id}")
        for prefix in ("draft", "replaced")
    )
    writer.parquet(staging.path)
    if target.exists():
        target.move_to(backup)
    try:
        staging.move_to(target)
    except Exception:
        if backup.exists():
            backup.move_to(target)
        raise


def read_saved(spark: SparkSession, path: str) -> DataFrame:
    """Read the Parquet table at ``path``, even while ``save_table`` is replacing it.

    The directory swap is not atomic. Between the two renames, or if the writer was killed at
    that point, this falls back to the latest backup.
    """
    target = Folder(spark, path)
    if not target.exists():
        backups = [
            name
            for name in _get_runs_folder(target).names()
            if name.startswith("replaced-")
        ]
        target = _get_runs_folder(target).child(max(backups)) if backups else target
    return spark.read.parquet(target.path)


def save_table(
    df: DataFrame,
    path: str | None,
    label: str = "table",
    partition_by: str | None = None,
) -> DataFrame:
    """Write Parquet, replacing any existing output, and return the saved table.

    Existing output stays in place until the new write completes, so a failed run leaves it
    readable. It is then kept as a backup in the sibling ``_<name>.runs`` directory, for manual
    restore or cleanup. ``read_saved`` returns a complete table no matter where a rerun fails.
    Without a path, the table is written to scratch space under ``label``.
    """
    spark = df.sparkSession
    path = str(path or new_scratch_path(spark, label))
    if partition_by:
        # Rebalance to write few files per partition while still splitting large partitions.
        writer = df.hint("rebalance", partition_by).write.partitionBy(partition_by)
    else:
        writer = df.write
    if (target := Folder(spark, path)).exists() or _get_runs_folder(target).exists():
        _write_and_swap(writer, target)
    else:
        writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def save_elasticities(elasticities: DataFrame, path: str | None) -> DataFrame:
    """Save coefficients as a file that ``read_elasticity_feed`` accepts."""
    path = (
        path or new_scratch_path(elasticities.sparkSession, "elasticities") + ".parquet"
    )
    if not is_parquet(path):
        raise ValueError(
            f"{path} must end in .parquet, or it would be read back as CSV"
        )
    return save_table(elasticities, path)
