"""Localized retail pricing on Spark.

This package exports the daily pricing run and its stages. Reports, models and streaming jobs live
in the subpackages, each of which has a ``queries`` module that runs them on a data directory.
"""

from shelfprice.inventory.rules import decide_inventory
from shelfprice.kvi.scoring import score_items
from shelfprice.kvi.signals import sales_signals
from shelfprice.plans.daily import PricingRun, run_daily_pricing
from shelfprice.plans.stages import (
    cluster_stores_from_files,
    decide_inventory_from_file,
    load_elasticities,
    load_till_files,
    reprice_from_files,
    review_saved_run,
    score_items_from_files,
    transfer_elasticity_file,
)
from shelfprice.policy import InventoryPolicy, Policy, PricingPolicy, ScoringPolicy
from shelfprice.pricing.drift import price_drift
from shelfprice.pricing.online import online_prices
from shelfprice.pricing.recommend import as_recommendations, price_scores, price_stock
from shelfprice.session import session_builder
from shelfprice.sources.files import read_saved
from shelfprice.sources.tables import Tables
from shelfprice.stores.clustering import cluster_stores

__all__ = [
    "InventoryPolicy",
    "Policy",
    "PricingPolicy",
    "PricingRun",
    "ScoringPolicy",
    "Tables",
    "as_recommendations",
    "cluster_stores",
    "cluster_stores_from_files",
    "decide_inventory",
    "decide_inventory_from_file",
    "load_elasticities",
    "load_till_files",
    "online_prices",
    "price_drift",
    "price_scores",
    "price_stock",
    "read_saved",
    "reprice_from_files",
    "review_saved_run",
    "run_daily_pricing",
    "sales_signals",
    "score_items",
    "score_items_from_files",
    "session_builder",
    "transfer_elasticity_file",
]
