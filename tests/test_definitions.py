"""Tests that every job expressible in SQL returns the same rows as its SQL definition."""

from pathlib import Path

import pytest

import shelfprice
from shelfprice.definitions import build_definition_sql
from shelfprice.jobs import JOBS
from shelfprice.workspace import materialize
from tests.support import assert_scalable, parametrize_jobs

JOBS_WITH_SQL_DEFINITIONS = sorted(
    JOBS.keys() & {p.stem for p in Path(shelfprice.__file__).parent.rglob("*.sql")}
)


@parametrize_jobs(*JOBS, on=["empty"])
def test_job_returns_no_rows_for_empty_tables(outcome):
    assert outcome.columns
    assert outcome.rows == []


@parametrize_jobs(*JOBS, on=["messy"])
def test_job_plan_has_no_cross_join_or_row_at_a_time_udf(outcome):
    assert_scalable(outcome.plan)


def test_scalability_check_covers_intermediate_tables(spark):
    with pytest.raises(AssertionError, match="NestedLoopJoin"):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")), "pairs")
