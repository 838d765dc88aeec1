"""Predicates that interpret the codes in the stock file and the transaction log."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from shelfprice.functions.logic import all_not_null
from shelfprice.functions.numbers import is_positive, or_false
from shelfprice.policy import KVI_TIERS


def is_sale() -> Column:
    """Match paid sales with a non-null item and timestamp, excluding returns and free items."""
    return (
        all_not_null("tpnd", "sold_at")
        & (col("quantity") > 0)
        & is_positive("total_net_spend_amt")
    )


def is_in_basket() -> Column:
    """Match transaction lines with an item, a basket id and a positive quantity, paid or free."""
    return all_not_null("tpnd", "transaction_uid") & (col("quantity") > 0)


def is_discounted() -> Column:
    """Match transaction lines with a discount."""
    return or_false(is_positive("discount_amt"))


def is_loyalty() -> Column:
    """Match transaction lines from loyalty card purchases."""
    return col("cc_flag").eqNullSafe("cc")


def is_listed() -> Column:
    """Match stock rows on the legacy, manually maintained list of key value items."""
    return or_false(col("top300_kvi").isin("Y", "y"))


def is_kvi() -> Column:
    """Match scored rows in the key value item (KVI) tiers, which drive price perception."""
    return col("kvi_tier").isin(*KVI_TIERS)
