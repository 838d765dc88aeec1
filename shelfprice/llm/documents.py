"""Text and identity conventions shared by the operators on document tables.

A document is identified by the composite key of ``doc_id`` and a hash of its text. Null or reused
ids therefore never conflate different texts or skew a join onto one key. Rows with the same id and
text count as one document and get one result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, xxhash64

IDENTITY_COLUMNS = ("doc_id", "text_hash")


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(col(name).cast("string"), lit("")).alias(name)


def assign_fold(num_folds: int) -> Column:
    """Assign a deterministic fold: the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def identity_columns() -> list[Column]:
    """Return the expressions for ``IDENTITY_COLUMNS``, computed from ``doc_id`` and ``text``."""
    return [col("doc_id").cast("long"), xxhash64(text_or_empty()).alias("text_hash")]


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left-join documents to findings as the structs ``doc`` and ``found`` (null if unmatched).

    ``findings`` must be unique on ``IDENTITY_COLUMNS``. The structs prevent column name collisions
    between the two sides.
    """
    keyed_docs = docs.select(struct("*").alias("doc"), *identity_columns()).alias(
        "rows"
    )
    keyed_findings = findings.select(
        struct("*").alias("found"), *IDENTITY_COLUMNS
    ).alias("findings")
    conditions = [
        col(f"rows.{key}").eqNullSafe(col(f"findings.{key}"))
        for key in IDENTITY_COLUMNS
    ]
    return keyed_docs.join(keyed_findings, conditions, "left").select("doc", "found")
