"""Scratch space on shared storage for results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shelfprice.sources.folders import ScratchFolder

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"

_scratch_roots: dict[str, str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def is_single_node(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks share this machine's disk."""
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured on a cluster."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_single_node(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {SHARED_FOLDER_CONFIG_KEY} to a folder that every executor can reach"
    )


def get_scratch_root(spark: SparkSession) -> str:
    """Return this process's scratch directory on shared storage. It is deleted when Spark exits."""
    shared_dir = get_shared_folder(spark)
    if shared_dir not in _scratch_roots:
        root = ScratchFolder(spark, shared_dir, "shelfprice")
        root.remove_at_exit()
        _scratch_roots[shared_dir] = root.path
    return _scratch_roots[shared_dir]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the active ``scratch_scope``, falling back to the scratch root."""
    return f"{_scope.get() or get_scratch_root(spark)}/{label}-{uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created within the block when it exits.

    A job that runs repeatedly in one session then needs no more storage than a single run.
    """
    folder = ScratchFolder(spark, get_scratch_root(spark), "scope")
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read them back, so they are computed only once.

    This truncates the lineage, survives executor loss, and gives Spark accurate size statistics
    for choosing a join strategy.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
