"""Staging: typing, deduplicating and flagging the raw exports.

Each function maps a raw export DataFrame to a cleaned one. All are narrow
(per-row) transformations except :func:`dedup_orders`, which is one hash
aggregate with map-side combining, so copies collapse before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mrrkit.functions.parsing import (
    null_if_sentinel,
    strict_cast,
    strict_date,
    strip_trailing_commas,
    trim_spaces,
    unreadable_date,
    unreadable_number,
)

#: Price at or below which an order line is a placeholder, not revenue.
PLACEHOLDER_PRICE = 0.01

#: Join dates of the customers moved in from the old platform.
MIGRATION_DATES = ("2016-10-26", "2016-10-27")

#: Typed order-line columns, in order; they are also the dedup key.
ORDER_COLUMNS = [
    "client_id",
    "ordercode",
    "renewcode",
    "orderdate",
    "expiredate",
    "subscription_id",
    "product_id",
    "quantity",
    "productprice",
    "currency",
    "duration_months",
    "flag_recurring",
]

# Raw statuses mapped to each cleaned status class (exact text).
CANCELLED_STATUSES = ("CANCELLED", "TO DELETE", "LOST")
SUSPENDED_STATUSES = ("SUSPENDED", "UNPAID", "AWAITING PAYMENT")
IN_TRANSITION_STATUSES = (
    "MAINTENANCE CHANGED",
    "OWNER CHANGED",
    "OWNER CHANGE IN PROGRESS",
    "TOWEPANEL",
    "PRE-WAIVED",
    "TO VERIFY",
)
#: Raw statuses that put a subscription at risk of churning.
AT_RISK_STATUSES = ("AWAITING PAYMENT", "UNPAID")

#: The six status classes a cleaned subscription can have.
STATUS_CLASSES = ("ACTIVE", "EXPIRED_SILENT", "CANCELLED", "SUSPENDED", "IN_TRANSITION", "OTHER")


def _date_lit(d: str | dt.date) -> Column:
    return F.lit(str(d)).cast("date")


def clean_orders(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Type the twelve order columns; every input row is kept.

    ``'NULL'`` or null subscription ids become null; product ids become their
    decimal text; terms are read as numbers so ``'12'`` and ``'12.0'`` agree.
    Text is neither trimmed nor re-cased. Unreadable values fail the job.
    Columns named in ``carry`` (such as ``loaded_at``) are passed through
    after the twelve.
    """
    return raw.select(
        F.col("client_id").cast("long").alias("client_id"),
        F.col("ordercode"),
        F.col("renewcode"),
        strict_date(F.col("orderdate"), "orderdate").alias("orderdate"),
        strict_date(F.col("expiredate"), "expiredate").alias("expiredate"),
        strict_cast(null_if_sentinel(F.col("subscription_id")), "long", "subscription_id").alias("subscription_id"),
        F.col("product_id").cast("string").alias("product_id"),
        F.col("quantity").cast("long").alias("quantity"),
        F.col("productprice").cast("double").alias("productprice"),
        F.col("currency"),
        strict_cast(F.col("duration_months"), "double", "duration_months").alias("duration_months"),
        F.col("flag_recurring").cast("long").alias("flag_recurring"),
        *carry,
    )


def order_fault(raw: DataFrame) -> Column:
    """The first column of a raw order line that :func:`clean_orders` can't type, or null."""
    faults = {
        "orderdate": unreadable_date(raw["orderdate"]),
        "expiredate": unreadable_date(raw["expiredate"]),
        "subscription_id": unreadable_number(null_if_sentinel(raw["subscription_id"]), "long"),
        "duration_months": unreadable_number(raw["duration_months"], "double"),
    }
    return F.coalesce(*(F.when(fault, name) for name, fault in faults.items()))


def dedup_orders(orders: DataFrame) -> DataFrame:
    """One row per distinct typed order line (nulls equal each other).

    Lines sharing only an order code are splits or repricings and stay. The
    plan is a hash aggregate on all twelve columns with a partial aggregate
    before the shuffle, so repeated deliveries collapse map-side, and the hash
    spreads a client with many lines over all partitions.
    """
    return orders.dropDuplicates(ORDER_COLUMNS)


def revenue_valid(price: Column, quantity: Column, recurring: Column, min_price: float = PLACEHOLDER_PRICE) -> Column:
    """True exactly when price > min_price, quantity > 0 and the line recurs; never null.

    Written as a plain conjunction with explicit not-null tests (false, never
    null, when an input is null), so a filter on it is pushed into the
    Parquet scan, where row-group statistics can skip placeholder lines.
    """
    return (
        price.isNotNull()
        & quantity.isNotNull()
        & recurring.isNotNull()
        & (price > F.lit(min_price))
        & (quantity > 0)
        & (recurring == 1)
    )


def flag_revenue_valid(orders: DataFrame, min_price: float = PLACEHOLDER_PRICE) -> DataFrame:
    """Add ``is_revenue_valid`` (see :func:`revenue_valid`); drops nothing."""
    return orders.withColumn(
        "is_revenue_valid",
        revenue_valid(F.col("productprice"), F.col("quantity"), F.col("flag_recurring"), min_price),
    )


def stage_orders(raw: DataFrame, min_price: float = PLACEHOLDER_PRICE) -> DataFrame:
    """The staging orders relation: typed, deduplicated and flagged lines."""
    return flag_revenue_valid(dedup_orders(clean_orders(raw)), min_price)


def clean_customers(raw: DataFrame, migration_dates: Sequence[str] = MIGRATION_DATES) -> DataFrame:
    """Clean customer records; repeated ids are kept.

    Country: spaces trimmed, ``'UNKNOWN'`` when empty or null. Join date:
    ``'NULL'`` text is null. Segment: trimmed and upper-cased. The migration
    flag tests the raw, untrimmed join-date text: null for a null date, false
    for the text ``'NULL'``.
    """
    country = trim_spaces(F.col("client_country"))
    return raw.select(
        F.col("client_id"),
        F.when(country.isNull() | (country == ""), F.lit("UNKNOWN")).otherwise(country).alias("client_country"),
        strict_date(null_if_sentinel(F.col("join_date")), "join_date").alias("join_date"),
        F.upper(trim_spaces(F.col("segment"))).alias("segment"),
        F.col("join_date").isin(*migration_dates).alias("is_migration_cohort"),
    )


def clean_products(raw: DataFrame) -> DataFrame:
    """Clean the catalogue: rows without a code are dropped, ids typed, text trimmed.

    Trailing commas are stripped from the category before trimming, so
    ``'Hosting,, '`` keeps its commas (they are not last) and ``' Hosting ,'``
    becomes ``'Hosting'``.
    """
    return raw.filter(F.col("product_code").isNotNull()).select(
        strict_cast(F.col("product_id"), "long", "product_id").alias("product_id"),
        trim_spaces(F.col("product_code")).alias("product_code"),
        trim_spaces(F.col("product_desc")).alias("product_desc"),
        trim_spaces(F.col("product_subgroup_desc")).alias("product_subgroup_desc"),
        trim_spaces(F.col("product_group_desc")).alias("product_group_desc"),
        trim_spaces(F.col("product_subcat_desc")).alias("product_subcat_desc"),
        trim_spaces(strip_trailing_commas(F.col("product_cat_desc"))).alias("product_cat_desc"),
    )


def clean_subscriptions(raw: DataFrame) -> DataFrame:
    """Type subscription records; the raw status is carried for classification."""
    return raw.select(
        F.col("subscription_id"),
        strict_date(F.col("creation_date"), "creation_date").alias("creation_date"),
        strict_date(F.col("start_date"), "start_date").alias("start_date"),
        strict_date(F.col("expire_date"), "expire_date").alias("expire_date"),
        null_if_sentinel(trim_spaces(F.col("status"))).alias("status_raw"),
        trim_spaces(F.col("product_code")).alias("product_code"),
        F.col("status"),
    )


def status_class(status: Column, expire_date: Column, as_of: str | dt.date) -> Column:
    """The six-value status class of a raw (untrimmed) status; first match wins."""
    missing = status.isNull() | (status == "NULL")
    cutoff = _date_lit(as_of)
    return (
        F.when(missing & (expire_date >= cutoff), "ACTIVE")
        .when(missing & (expire_date < cutoff), "EXPIRED_SILENT")
        .when(status.isin(*CANCELLED_STATUSES), "CANCELLED")
        .when(status.isin(*SUSPENDED_STATUSES), "SUSPENDED")
        .when(status.isin(*IN_TRANSITION_STATUSES), "IN_TRANSITION")
        .otherwise("OTHER")
    )


def classify_status(subs: DataFrame, as_of: str | dt.date, keep_raw_status: bool = False) -> DataFrame:
    """Add ``subscription_status_clean`` and ``is_at_risk``, judged on the raw status.

    ``is_at_risk`` is null for a null raw status and false for the text
    ``'NULL'``. The raw status is dropped unless ``keep_raw_status``.
    """
    extra = ["status"] if keep_raw_status else []
    return subs.select(
        "subscription_id",
        "creation_date",
        "start_date",
        "expire_date",
        "status_raw",
        "product_code",
        status_class(F.col("status"), F.col("expire_date"), as_of).alias("subscription_status_clean"),
        F.col("status").isin(*AT_RISK_STATUSES).alias("is_at_risk"),
        *extra,
    )


def stage_subscriptions(raw: DataFrame, as_of: str | dt.date, keep_raw_status: bool = False) -> DataFrame:
    """The staging subscriptions relation: typed and classified."""
    return classify_status(clean_subscriptions(raw), as_of, keep_raw_status)


def repair_export(df: DataFrame) -> DataFrame:
    """Strip stray trailing commas from column names and from the last column's values.

    A header such as ``product_cat_desc,,,,`` becomes ``product_cat_desc``;
    values lose only a final run of commas. Nothing is trimmed or retyped.
    """
    names = [n.rstrip(",") for n in df.columns]
    last = df.columns[-1]
    cols = [F.col(f"`{c}`").alias(n) for c, n in zip(df.columns[:-1], names[:-1])]
    cols.append(strip_trailing_commas(F.col(f"`{last}`")).alias(names[-1]))
    return df.select(*cols)
