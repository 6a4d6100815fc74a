"""Data-quality rules: each check returns the violating rows; no rows means pass.

:func:`quality_report` evaluates all 26 rules of the build as one small table
of violation counts. Row rules of a relation are counted in one aggregate over
its broken rows only, which few files hold.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.functions.money import from_units, rounded_ratio, to_units
from mrrkit.operators.cleaning import PLACEHOLDER_PRICE, STATUS_CLASSES
from mrrkit.operators.kpis import single_row
from mrrkit.sources.exports import ORDER_BUSINESS_COLUMNS

#: Columns of the staging orders that must be filled, and the key shown for a violating row.
ORDER_REQUIRED = ("ordercode", "client_id", "is_revenue_valid")
ORDER_KEY = ("client_id", "ordercode", "orderdate")

#: Not-null rules per relation (16 in all).
NOT_NULL_RULES: dict[str, tuple[str, ...]] = {
    "stg_orders": ("ordercode", "client_id", "is_revenue_valid"),
    "stg_customers": ("client_id",),
    "stg_products": ("product_id",),
    "stg_subscriptions": ("subscription_id",),
    "fct_orders": ("client_id", "is_revenue_valid"),
    "fct_mrr_monthly": ("client_id", "month_date", "mrr"),
    "fct_mrr_waterfall": ("month_date", "mrr_movement_type"),
    "dim_customers": ("client_id",),
    "dim_products": ("product_id",),
    "dim_subscriptions": ("subscription_id",),
}

#: Uniqueness rules per relation (6 in all).
UNIQUE_RULES: dict[str, str] = {
    "stg_customers": "client_id",
    "stg_products": "product_id",
    "stg_subscriptions": "subscription_id",
    "dim_customers": "client_id",
    "dim_products": "product_id",
    "dim_subscriptions": "subscription_id",
}


def check_not_null(df: DataFrame, columns: Sequence[str] = ORDER_REQUIRED, key: Sequence[str] = ORDER_KEY) -> DataFrame:
    """One row per (row, named column) where the column is null, with the row's key.

    One scan: each row emits the names of its null columns through an
    ``explode``, instead of one filtered scan per column.
    """
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    nulls = F.filter(names, lambda x: x.isNotNull())
    return df.select(F.explode(nulls).alias("null_column"), *key)


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-null key values held by more than one row, with the number of rows."""
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def check_unique(relations: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Repeated non-null keys per relation: relation, key column, key value, occurrences."""
    parts = [
        duplicate_keys(df, key).select(
            F.lit(name).alias("relation"),
            F.lit(key).alias("key_column"),
            F.col(key).cast("long").alias("key_value"),
            "occurrences",
        )
        for name, (df, key) in relations.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_accepted_values(classified: DataFrame, accepted: Sequence[str] = STATUS_CLASSES) -> DataFrame:
    """Subscriptions whose non-null status class is not one of the accepted values."""
    cls = F.col("subscription_status_clean")
    return classified.filter(cls.isNotNull() & ~cls.isin(*accepted)).select("subscription_id", "subscription_status_clean")


def check_mrr_non_negative(monthly: DataFrame) -> DataFrame:
    """Monthly MRR rows with negative MRR (null MRR is not a violation)."""
    return monthly.filter(F.col("mrr") < 0)


def check_valid_price(staged_orders: DataFrame, min_price: float = PLACEHOLDER_PRICE) -> DataFrame:
    """Lines flagged revenue-valid although priced at or below the placeholder."""
    return staged_orders.filter(F.col("is_revenue_valid") & (F.col("productprice") <= F.lit(min_price)))


def check_clients_exist(monthly: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per MRR row whose client has no customer record (a null client included)."""
    known = customers.select("client_id").filter(F.col("client_id").isNotNull()).distinct()
    return monthly.select("client_id").join(known, "client_id", "left_anti")


def _rule_rows(table: str, counts: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Reshape a one-row aggregate with one column per rule into (table, rule, violations) rows."""
    structs = [F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col(col).cast("long").alias("violations")) for rule, col in rules]
    return counts.select(F.inline(F.array(*structs)))


def quality_report(relations: Mapping[str, DataFrame], min_price: float = PLACEHOLDER_PRICE) -> DataFrame:
    """Evaluate the 26 rules over staging relations and marts; one row per rule.

    ``relations`` maps the names stg_orders, stg_customers, stg_products,
    stg_subscriptions, fct_orders, fct_mrr_monthly, fct_mrr_waterfall,
    dim_customers, dim_products and dim_subscriptions to DataFrames.
    """
    row_rules = {table: [(f"not_null:{c}", F.col(c).isNull()) for c in columns] for table, columns in NOT_NULL_RULES.items()}
    unpaid = F.col("is_revenue_valid") & (F.col("productprice") <= F.lit(min_price))
    row_rules["stg_orders"].append(("revenue_valid_implies_positive_price", unpaid))
    row_rules["fct_mrr_monthly"].append(("mrr_non_negative", F.col("mrr") < 0))
    row_rules["stg_subscriptions"].append(
        ("accepted_values:subscription_status_clean", ~F.col("subscription_status_clean").isin(*STATUS_CLASSES))
    )
    parts: list[DataFrame] = []
    for table, rules in row_rules.items():
        # Spark carries the filter into the scan, below the dedup of order lines, so only broken rows are shuffled.
        broken = relations[table].filter(reduce(or_, (violated for _, violated in rules)))
        counts = broken.agg(*[F.count_if(violated).alias(f"_{i}") for i, (_, violated) in enumerate(rules)])
        parts.append(_rule_rows(table, counts, [(rule, f"_{i}") for i, (rule, _) in enumerate(rules)]))
    for table, key in UNIQUE_RULES.items():
        counts = duplicate_keys(relations[table], key).agg(F.count(F.lit(1)).alias("_dup"))
        parts.append(_rule_rows(table, counts, [(f"unique:{key}", "_dup")]))
    orphans = check_clients_exist(relations["fct_mrr_monthly"], relations["dim_customers"]).agg(
        F.count(F.lit(1)).alias("_orphans")
    )
    parts.append(_rule_rows("fct_mrr_monthly", orphans, [("mrr_clients_exist_in_dim", "_orphans")]))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.select("table_name", "rule", "violations", (F.col("violations") == 0).alias("passed"))


def reconcile_mrr(fact: DataFrame, monthly: DataFrame) -> DataFrame:
    """Grain keys whose stored MRR differs from the sum of their valid order lines, or exists on one side only.

    Keys match null-safely, so a null category reconciles with a null category.
    """
    expected = (
        fact.filter(F.col("is_revenue_valid"))
        .groupBy("client_id", F.col("order_month").alias("month_date"), "product_cat_desc")
        .agg(F.sum(to_units(F.col("mrr_contribution"))).alias("_expected"))
    )
    stored = monthly.select(
        F.col("client_id").alias("_s_client"),
        F.col("month_date").alias("_s_month"),
        F.col("product_cat_desc").alias("_s_cat"),
        to_units(F.col("mrr")).alias("_stored"),
    )
    cond = (
        expected["client_id"].eqNullSafe(stored["_s_client"])
        & expected["month_date"].eqNullSafe(stored["_s_month"])
        & expected["product_cat_desc"].eqNullSafe(stored["_s_cat"])
    )
    both = expected.join(stored, cond, "full_outer")
    differs = (
        F.col("_expected").isNull()
        | F.col("_stored").isNull()
        | (F.col("_expected") != F.col("_stored"))
    )
    exp_present = F.col("_expected").isNotNull()
    return both.filter(differs).select(
        F.when(exp_present, F.col("client_id")).otherwise(F.col("_s_client")).alias("client_id"),
        F.when(exp_present, F.col("month_date")).otherwise(F.col("_s_month")).alias("month_date"),
        F.when(exp_present, F.col("product_cat_desc")).otherwise(F.col("_s_cat")).alias("product_cat_desc"),
        from_units(F.col("_expected")).alias("expected_mrr"),
        from_units(F.col("_stored")).alias("stored_mrr"),
    )


#: Child-to-parent levels of the product hierarchy.
HIERARCHY_LEVELS = (
    ("product_subgroup_desc", "product_group_desc"),
    ("product_group_desc", "product_subcat_desc"),
    ("product_subcat_desc", "product_cat_desc"),
)


def hierarchy_conflicts(products: DataFrame, levels: Sequence[tuple[str, str]] = HIERARCHY_LEVELS) -> DataFrame:
    """Hierarchy members with more than one distinct non-null parent."""
    parts = [
        products.filter(F.col(child).isNotNull() & F.col(parent).isNotNull())
        .groupBy(child)
        .agg(F.countDistinct(parent).alias("parents"))
        .filter(F.col("parents") > 1)
        .select(F.lit(child).alias("level"), F.col(child).alias("member"), "parents")
        for child, parent in levels
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ordercode_splits(staged_orders: DataFrame) -> DataFrame:
    """Order codes carrying two or more deduplicated lines, with their distinct prices, subscriptions and products."""
    return (
        staged_orders.groupBy("ordercode")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("productprice").alias("distinct_prices"),
            F.countDistinct("subscription_id").alias("distinct_subscriptions"),
            F.countDistinct("product_id").alias("distinct_products"),
        )
        .filter(F.col("lines") >= 2)
    )


def order_issue_report(raw_orders: DataFrame, business_columns: Sequence[str] | None = None) -> DataFrame:
    """Count and share of each known defect among raw order lines (repeats included).

    Issues: placeholder_price, zero_quantity, one_time_charge, refund,
    unlinked and duplicate (rows beyond the first among rows equal in the
    twelve raw business columns). A null never meets a test; a row can count
    under several issues.

    Repeats are looked for by a hash of the line, which takes a tenth of a
    line's memory, and only lines whose hash repeats are compared in full.
    """
    cols = list(business_columns or ORDER_BUSINESS_COLUMNS)
    sub = F.col("subscription_id")
    tests = raw_orders.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("productprice") == 0.01).alias("placeholder_price"),
        F.count_if(F.col("quantity") == 0).alias("zero_quantity"),
        F.count_if(F.col("flag_recurring") == 0).alias("one_time_charge"),
        F.count_if(F.col("productprice") < 0).alias("refund"),
        F.count_if(sub.isNull() | (sub == "NULL")).alias("unlinked"),
    )
    hashed = raw_orders.select(*cols, F.xxhash64(*cols).alias("_hash"))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    dupes = (
        hashed.join(repeated, "_hash", "left_semi")
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("duplicate"))
    )
    counts = single_row(tests, dupes)
    issues = ["placeholder_price", "zero_quantity", "one_time_charge", "refund", "unlinked", "duplicate"]
    structs = [
        F.struct(
            F.lit(i).alias("issue"),
            F.col(i).cast("long").alias("lines"),
            rounded_ratio(F.col(i) * 100, F.col("_rows"), 0, 2).alias("share_pct"),
        )
        for i in issues
    ]
    return counts.select(F.inline(F.array(*structs)))
