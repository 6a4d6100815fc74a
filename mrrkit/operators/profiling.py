"""Profiling the raw exports before modelling.

Every profile is a distributed aggregate: columns are reshaped to a long
(column, value) form with ``explode`` and aggregated per column, so only
results reach the driver. Exact quantiles come from :func:`exact_quantiles`,
which never gathers a column's values (or its distinct values) in one task;
:func:`approx_numeric_summary` uses a fixed-memory sketch instead.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.functions.parsing import lenient_date
from mrrkit.plans.joins import broadcast_if_bounded

QUARTILES = (0.25, 0.5, 0.75)
MICROS_PER_DAY = 86_400_000_000


def _long_form(df: DataFrame, columns: dict[str, Column], extra: Sequence[Column] = ()) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(n).alias("column_name"), c.alias("value")) for n, c in columns.items()])
    return df.select(*extra, F.inline(pairs))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: its type as read, the row count and the non-null count (one pass)."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}") for i, f in enumerate(df.schema.fields)],
    )
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("_rows").alias("row_count"),
            F.col(f"_nn{i}").alias("non_null_count"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return counts.select(F.inline(F.array(*rows)))


#: Value buckets per group used to split the prefix sums of :func:`exact_quantiles`.
QUANTILE_BUCKETS = 512


#: Largest (group, bucket) table broadcast when the caller bounds the number of groups.
MAX_BROADCAST_BUCKET_ROWS = 1_000_000


def _borders_passed(borders: Column, value: Column, buckets: int) -> Column:
    """How many of the sorted ``borders`` lie below ``value``, by binary search; at most ``4 * buckets``."""
    steps = [2**k for k in range((2 * buckets).bit_length() - 1, -1, -1)]

    def step(passed: Column, size: Column) -> Column:
        return F.when(F.get(borders, passed + size - 1) < value, passed + size).otherwise(passed)

    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), step)


#: Values sampled for each border that is kept; more of them make the buckets more alike in size.
BORDER_SAMPLE = 8


def _in_buckets(counts: DataFrame, keys: Sequence[str], buckets: int, small: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Adds the group's row count ``_n`` and each distinct value's bucket ``_b``, rising with the value."""
    v = F.col("value")
    classes = F.ceil(F.count(v) / (buckets * BORDER_SAMPLE)).alias("_classes")
    sizes = counts.groupBy(*keys).agg(F.sum("_c").alias("_n"), classes)
    sampled = F.when(F.pmod(F.xxhash64(v), F.col("_classes")) == 0, v)
    borders = counts.join(small(sizes), keys).groupBy(*keys, "_n").agg(F.sort_array(F.collect_list(sampled)).alias("_borders"))
    kept = F.filter("_borders", lambda _, i: i % BORDER_SAMPLE == BORDER_SAMPLE - 1)
    borders = borders.withColumn("_borders", kept)
    return counts.join(small(borders), keys).withColumn("_b", _borders_passed(F.col("_borders"), v, buckets)).drop("_borders")


def exact_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    quantiles: Sequence[float],
    buckets: int = QUANTILE_BUCKETS,
    groups_at_most: int | None = None,
) -> DataFrame:
    """Exact quantiles of ``value`` per group, interpolated at ``q * (count - 1)``.

    Same results as Spark's ``percentile``, without its memory profile: the
    rows are first counted per distinct value (a distributed aggregate), the
    distinct values are cut into buckets at borders sampled from them, bucket
    totals are prefix-summed (a small table, broadcast after a size check),
    and a running count inside each bucket gives every distinct value its rank
    range. The sample is chosen by the values' hashes: the same in every task
    and retry, and spread evenly over the values however far apart they lie,
    so a few extreme ones leave the buckets balanced. When the
    caller bounds the number of groups (``groups_at_most``, e.g. a fixed list
    of columns) and the bound times ``buckets`` is small, borders and bucket
    offsets are broadcast; otherwise adaptive execution decides from their
    measured size. Returns ``keys`` plus one ``_q{i}`` column per quantile.
    """
    bounded = groups_at_most is not None and groups_at_most * buckets <= MAX_BROADCAST_BUCKET_ROWS

    def small(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if bounded else df

    keys = list(keys)
    v = F.col("value")
    counts = values.filter(v.isNotNull()).groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("_c"))
    counts = _in_buckets(counts, keys, buckets, small)
    totals = counts.groupBy(*keys, "_b").agg(F.sum("_c").alias("_bc"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_b", F.coalesce(F.sum("_bc").over(before), F.lit(0)).alias("_off"))
    upto = Window.partitionBy(*keys, "_b").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.join(small(offsets), [*keys, "_b"]).withColumn("_end", F.col("_off") + F.sum("_c").over(upto))
    start, end = F.col("_end") - F.col("_c"), F.col("_end")
    aggs = []
    for i, q in enumerate(quantiles):
        pos = (F.col("_n") - 1).cast("double") * F.lit(float(q))
        for side, rank in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            aggs.append(F.max(F.when((start <= rank) & (rank < end), v)).alias(f"_{side}{i}"))
        aggs.append(F.first(pos).alias(f"_pos{i}"))
    picked = ranked.groupBy(*keys).agg(*aggs)
    out = []
    for i in range(len(quantiles)):
        pos, lo, hi = F.col(f"_pos{i}"), F.col(f"_lo{i}"), F.col(f"_hi{i}")
        lower, higher = F.floor(pos), F.ceil(pos)
        out.append(
            F.when(lower == higher, lo).otherwise((higher - pos) * lo + (pos - lower) * hi).alias(f"_q{i}")
        )
    return picked.select(*keys, *out)


def _summary(values: DataFrame, keys: Sequence[str], exact: bool, accuracy: int = 10000, groups_at_most: int | None = None) -> DataFrame:
    v = F.col("value")
    stats = values.groupBy(*keys).agg(
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        *([] if exact else [F.percentile_approx(v, list(QUARTILES), accuracy).alias("_q")]),
    )
    if not exact:
        return stats
    quant = exact_quantiles(values, keys, QUARTILES, groups_at_most=groups_at_most)
    quant = quant.select(*keys, F.array(*[F.col(f"_q{i}") for i in range(len(QUARTILES))]).alias("_q"))
    return stats.join(quant, list(keys), "left")


def numeric_columns(raw_orders: DataFrame) -> dict[str, Column]:
    """The numeric order columns as doubles; the term text is read as a number."""
    return {
        "quantity": F.col("quantity").cast("double"),
        "productprice": F.col("productprice").cast("double"),
        "flag_recurring": F.col("flag_recurring").cast("double"),
        "duration_months": F.col("duration_months").try_cast("double"),
    }


def numeric_summary(raw_orders: DataFrame, columns: dict[str, Column] | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per numeric column.

    Two scopes: ``all`` lines and ``unlinked`` lines (no subscription id, or
    the text ``'NULL'``). Quartiles interpolate linearly between order
    statistics at ``q * (count - 1)``.
    """
    cols = columns or numeric_columns(raw_orders)
    sub = F.col("subscription_id")
    unlinked = sub.isNull() | (sub == "NULL")
    scopes = F.filter(F.array(F.lit("all"), F.when(unlinked, F.lit("unlinked"))), lambda s: s.isNotNull())
    values = _long_form(raw_orders, cols, [F.explode(scopes).alias("scope")])
    stats = _summary(values, ["scope", "column_name"], exact=True, groups_at_most=2 * len(cols))
    # A scope without lines has its rows too, with a count of 0.
    listed = [(scope, column) for scope in ("all", "unlinked") for column in cols]
    grid = raw_orders.sparkSession.createDataFrame(listed, "scope string, column_name string")
    stats = grid.join(stats, ["scope", "column_name"], "left").fillna(0, ["count"])
    return stats.select(
        "scope", "column_name", "count", "mean", "std", "min",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"), "max",
    )


def approx_numeric_summary(raw_orders: DataFrame, columns: Sequence[str] = ("quantity", "productprice"), accuracy: int = 10000) -> DataFrame:
    """Exact count, mean, min and max with approximate quartiles (Greenwald-Khanna sketch).

    The sketch has fixed memory per column, with rank error about
    ``1 / accuracy`` of the count.
    """
    values = _long_form(raw_orders, {c: F.col(c).cast("double") for c in columns})
    stats = _summary(values, ["column_name"], exact=False, accuracy=accuracy)
    return stats.select(
        "column_name", "count", "mean", "min",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"), "max",
    )


def text_summary(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per text column: non-null count, distinct count, most frequent value and its frequency.

    Ties for the most frequent value go to the smallest value in binary
    string order.
    """
    cols = list(columns or df.columns)
    values = _long_form(df, {c: F.col(f"`{c}`").cast("string") for c in cols})
    # A column without values keeps its row of nulls, which counts nothing.
    freq = values.groupBy("column_name", "value").agg(F.count("value").alias("_n"))
    value = F.when(F.col("_n") > 0, F.col("value"))
    return freq.groupBy("column_name").agg(
        F.sum("_n").alias("count"),
        F.count(value).alias("unique"),
        F.min_by("value", F.struct((-F.col("_n")).alias("n"), F.col("value").alias("v"))).alias("top"),
        F.max(F.when(F.col("_n") > 0, F.col("_n"))).alias("freq"),
    )


def date_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per date column parsed from ISO text: count, mean, min, exact quartiles and max, as UTC instants.

    Quartiles are taken over day numbers and turned into instants, so a
    fraction of a day becomes a time of day.
    """
    values = _long_form(df, {c: F.unix_date(lenient_date(F.col(c))).cast("double") for c in columns})
    stats = _summary(values, ["column_name"], exact=True, groups_at_most=len(columns))

    def instant(days: Column) -> Column:
        return F.timestamp_micros(F.round(days * F.lit(float(MICROS_PER_DAY))).cast("long"))

    return stats.select(
        "column_name", "count",
        instant(F.col("mean")).alias("mean"),
        instant(F.col("min")).alias("min"),
        instant(F.col("_q")[0]).alias("p25"),
        instant(F.col("_q")[1]).alias("p50"),
        instant(F.col("_q")[2]).alias("p75"),
        instant(F.col("max")).alias("max"),
    )


def value_counts(df: DataFrame, column: str, normalize: bool = True, dropna: bool = True, top: int | None = None) -> DataFrame:
    """Frequencies of a column's values as written, most common first (ties by value).

    ``share`` divides by all counted rows through a scalar subquery, computed
    once. ``top`` keeps only the most common values, a top-k report.
    """
    src = df.select(F.col(column).alias("value"))
    if dropna:
        src = src.filter(F.col("value").isNotNull())
    counts = src.groupBy("value").agg(F.count(F.lit(1)).alias("count"))
    if normalize:
        total = src.agg(F.count(F.lit(1))).scalar()
        counts = counts.withColumn("share", F.col("count") / total)
    ordered = counts.orderBy(F.col("count").desc(), F.col("value").asc_nulls_first())
    return ordered.limit(top) if top else ordered


def largest_value_counts(df: DataFrame, column: Column | str, n: int = 10) -> DataFrame:
    """Row counts of the ``n`` largest distinct values, largest first (nulls dropped)."""
    value = F.col(column) if isinstance(column, str) else column
    return (
        df.select(value.alias("value"))
        .filter(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("value").desc())
        .limit(n)
    )


def placeholder_by_category(raw_orders: DataFrame, raw_products: DataFrame, price: float = 0.01, max_broadcast_products: int = 200_000) -> DataFrame:
    """Order lines at the placeholder price per raw product category text.

    Lines pair with every catalogue row whose id reads as the line's product
    id; unmatched lines drop out and a product listed twice counts twice.
    """
    lines = raw_orders.filter(F.col("productprice") == price).select(F.col("product_id").alias("_pid"))
    catalogue = raw_products.select(
        F.col("product_id").try_cast("long").alias("_cid"), "product_cat_desc"
    ).filter(F.col("_cid").isNotNull())
    catalogue = broadcast_if_bounded(catalogue, max_broadcast_products)
    return (
        lines.join(catalogue, lines["_pid"] == catalogue["_cid"])
        .groupBy("product_cat_desc")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def predicate_overlap(df: DataFrame, a: Column, b: Column) -> DataFrame:
    """Rows meeting ``a``, ``b``, both, and each alone, in one pass.

    A null never meets a test, and "not" holds only where the test is false.
    """
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(a).alias("a_rows"),
        F.count_if(b).alias("b_rows"),
        F.count_if(a & b).alias("both_rows"),
        F.count_if(a & ~b).alias("a_only"),
        F.count_if(b & ~a).alias("b_only"),
    )


def expiry_split(raw_subs: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Subscriptions unexpired (expiry on or after ``as_of``) and expired; null expiry in neither."""
    d = lenient_date(F.col("expire_date"))
    cutoff = F.lit(str(as_of)).cast("date")
    return raw_subs.agg(F.count_if(d >= cutoff).alias("unexpired"), F.count_if(d < cutoff).alias("expired"))


def unexpired_status_mix(raw_subs: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Raw status frequencies among unexpired subscriptions; null is a value of its own."""
    d = lenient_date(F.col("expire_date"))
    return (
        raw_subs.filter(d >= F.lit(str(as_of)).cast("date"))
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("status").asc_nulls_first())
    )


def orphan_keys(raw_orders: DataFrame, raw_products: DataFrame, raw_subs: DataFrame) -> DataFrame:
    """Distinct product and subscription ids named by order lines but missing from their exports.

    Ids are compared as numbers; null, ``'NULL'`` and unreadable ids drop out.
    """
    products = raw_products.select(F.col("product_id").try_cast("long").alias("key_value")).filter(
        F.col("key_value").isNotNull()
    )
    subs = raw_subs.select(F.col("subscription_id").cast("long").alias("key_value")).filter(
        F.col("key_value").isNotNull()
    )
    named_products = raw_orders.select(F.col("product_id").cast("long").alias("key_value")).filter(
        F.col("key_value").isNotNull()
    ).distinct()
    named_subs = raw_orders.select(F.col("subscription_id").try_cast("long").alias("key_value")).filter(
        F.col("key_value").isNotNull()
    ).distinct()
    return named_products.join(products, "key_value", "left_anti").select(
        F.lit("product_id").alias("key_name"), "key_value"
    ).unionByName(
        named_subs.join(subs, "key_value", "left_anti").select(F.lit("subscription_id").alias("key_name"), "key_value")
    )
