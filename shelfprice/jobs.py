"""Registry of the jobs and reports that run on a data directory, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfprice.baskets import queries as baskets
from shelfprice.catalog import queries as catalog
from shelfprice.competitors import queries as competitors
from shelfprice.demand import queries as demand
from shelfprice.inventory import queries as inventory
from shelfprice.kvi import queries as kvi
from shelfprice.pricing import queries as pricing
from shelfprice.stores import queries as stores
from shelfprice.streaming import queries as streaming

QUERY_MODULES = (
    stores,
    kvi,
    inventory,
    pricing,
    demand,
    competitors,
    baskets,
    catalog,
    streaming,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
