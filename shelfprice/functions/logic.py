"""Helpers for building predicates, sums and CASE WHEN expressions from lists."""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import expr, when


def all_not_null(*columns: str) -> Column:
    """Return a predicate that is true when all the given columns are non-null."""
    return expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def total(terms: Iterable[Column]) -> Column:
    """Sum the column expressions from left to right."""
    return reduce(add, terms)


def first_match(cases: Iterable[tuple[Column, object]], otherwise: object) -> Column:
    """Build a CASE WHEN expression that returns the value of the first matching condition."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, when(*first)).otherwise(
        otherwise
    )
