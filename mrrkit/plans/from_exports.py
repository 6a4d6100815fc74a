"""Jobs that run each report straight from a folder of raw exports.

Every function here takes ``(spark, folder)``, where ``folder`` holds one
Parquet dataset per export (``order_export``, ``customer_export``,
``product_export``, ``subscription_export``), and returns a DataFrame. They
compose the operators with the business defaults: report date 2025-01-01,
placeholder price 0.01, a 30-day churn grace period and term-spread views
through 2024-12-01. Jobs that store tables write under the session's store
folder (:func:`mrrkit.session.store_root`), each job in a folder of its own,
so one job's rebuild never replaces files another job's result still reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.operators import checks, cleaning, finance, forecast, kpis, linking, marts, profiling, recognition, recommendation, renewal_risk, retention
from mrrkit.plans import build, incremental, landing, storage
from mrrkit.plans.build import REPORT_DATE
from mrrkit.session import store_root
from mrrkit.sources.exports import Exports
from mrrkit.sources.tables import publish_table, publish_view

#: Last month of the term-spread and calendar-month views.
THROUGH = recognition.THROUGH

#: Lines loaded at or after this instant (UTC) are "new" for the incremental refresh job.
REFRESH_CUTOFF = "2024-07-01T00:00:00Z"

#: Product offers are learned from lines ordered before this day and compared with later ones.
LEARN_UNTIL = "2024-01-01"


def _x(spark: SparkSession, folder: str) -> Exports:
    return Exports(spark, folder)


def _store(spark: SparkSession, job: str) -> str:
    return f"{store_root(spark)}/{job}"


# -- staging -----------------------------------------------------------------


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines typed (dates, ids, terms as numbers); every row kept; unreadable values fail the job."""
    return cleaning.clean_orders(_x(spark, folder).orders)


def dedup_orders(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct typed order line; splits and repricings sharing an order code stay."""
    return cleaning.dedup_orders(cleaning.clean_orders(_x(spark, folder).orders))


def flag_revenue_valid(spark: SparkSession, folder: str) -> DataFrame:
    """The staging orders: deduplicated lines with is_revenue_valid."""
    return cleaning.stage_orders(_x(spark, folder).orders)


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer records with country defaulted, join date parsed, segment normalised and the migration cohort flagged."""
    return cleaning.clean_customers(_x(spark, folder).customers)


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue without code-less rows, ids typed, text trimmed, stray category commas stripped."""
    return cleaning.clean_products(_x(spark, folder).products)


def clean_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Subscriptions with dates parsed, the trimmed status and the raw status carried."""
    return cleaning.clean_subscriptions(_x(spark, folder).subscriptions)


def classify_status(spark: SparkSession, folder: str) -> DataFrame:
    """Subscriptions with their six-value status class and at-risk flag at the report date."""
    return cleaning.stage_subscriptions(_x(spark, folder).subscriptions, REPORT_DATE)


# -- marts -------------------------------------------------------------------


def customer_dim(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension: cleaned customers plus the join month (cohort key)."""
    return marts.customer_dim(cleaning.clean_customers(_x(spark, folder).customers))


def product_dim(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension: the seven cleaned catalogue columns."""
    return marts.product_dim(cleaning.clean_products(_x(spark, folder).products))


def _subscription_dim(x: Exports, keep_raw_status: bool = False) -> DataFrame:
    return marts.subscription_dim(cleaning.stage_subscriptions(x.subscriptions, REPORT_DATE, keep_raw_status), REPORT_DATE)


def subscription_dim(spark: SparkSession, folder: str) -> DataFrame:
    """The subscription dimension: classified subscriptions plus is_churned (30-day grace)."""
    return _subscription_dim(_x(spark, folder))


def _fact(x: Exports) -> DataFrame:
    return marts.order_fact(cleaning.stage_orders(x.orders), cleaning.clean_products(x.products))


def order_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The order-line fact: category, order month and each line's monthly contribution."""
    return _fact(_x(spark, folder))


def _monthly(x: Exports) -> DataFrame:
    return marts.mrr_monthly(_fact(x))


def mrr_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly MRR per client, month and category, with subscription and product counts."""
    return _monthly(_x(spark, folder))


def mrr_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Each client month against the client's previous observed month, with its movement type."""
    return marts.mrr_movements(_monthly(_x(spark, folder)))


def mrr_waterfall(spark: SparkSession, folder: str) -> DataFrame:
    """MRR waterfall: clients, MRR and change per month and movement type."""
    return marts.mrr_waterfall(marts.mrr_movements(_monthly(_x(spark, folder))))


def mrr_by_category_month(spark: SparkSession, folder: str) -> DataFrame:
    """MRR and paying clients per month and product category."""
    return marts.mrr_by_category_month(_monthly(_x(spark, folder)))


def category_mrr_waterfall(spark: SparkSession, folder: str) -> DataFrame:
    """MRR movements per product category: which lines of business grow, shrink or churn."""
    return marts.category_mrr_waterfall(_monthly(_x(spark, folder)))


# -- KPIs --------------------------------------------------------------------


def total_mrr(spark: SparkSession, folder: str) -> DataFrame:
    """KPI 1: total MRR per month."""
    return kpis.total_mrr(_monthly(_x(spark, folder)))


def mrr_growth(spark: SparkSession, folder: str) -> DataFrame:
    """KPI 2: month-over-month MRR growth in percent."""
    return kpis.mrr_growth(_monthly(_x(spark, folder)))


def new_mrr(spark: SparkSession, folder: str) -> DataFrame:
    """KPI 3: MRR of clients in their first observed month."""
    return kpis.new_mrr(_monthly(_x(spark, folder)))


def active_base(spark: SparkSession, folder: str) -> DataFrame:
    """KPI 4: active subscriptions and the distinct clients holding them."""
    x = _x(spark, folder)
    return kpis.active_base(_subscription_dim(x), cleaning.stage_orders(x.orders))


def arpu(spark: SparkSession, folder: str) -> DataFrame:
    """KPI 5: MRR per distinct client with MRR, per month."""
    return kpis.arpu(_monthly(_x(spark, folder)))


def churned_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """KPI 6: churned subscriptions per month of expiry."""
    return kpis.churned_subscriptions(_subscription_dim(_x(spark, folder)))


def customer_churn_rate(spark: SparkSession, folder: str) -> DataFrame:
    """KPI 7: clients with a churning subscription as a percent of clients with MRR."""
    x = _x(spark, folder)
    return kpis.customer_churn_rate(_monthly(x), _subscription_dim(x), cleaning.stage_orders(x.orders))


def cross_sell_rate(spark: SparkSession, folder: str) -> DataFrame:
    """KPI 8: share of clients with MRR in two or more categories."""
    return kpis.cross_sell_rate(_monthly(_x(spark, folder)))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """KPI 9: clients with MRR 0, 3, 6 and 12 months after their join month, per cohort."""
    x = _x(spark, folder)
    return kpis.cohort_retention(marts.customer_dim(cleaning.clean_customers(x.customers)), _monthly(x))


def customer_ltv(spark: SparkSession, folder: str) -> DataFrame:
    """KPI 10: average lifespan, average summed MRR, their ratio and the simplified LTV."""
    return kpis.customer_ltv(_monthly(_x(spark, folder)))


def monthly_kpi_board(spark: SparkSession, folder: str) -> DataFrame:
    """One row per month with the monthly KPIs side by side."""
    x = _x(spark, folder)
    return kpis.monthly_kpi_board(_monthly(x), _subscription_dim(x), cleaning.stage_orders(x.orders))


def currency_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, valid lines and MRR contribution per currency."""
    return kpis.currency_mix(cleaning.stage_orders(_x(spark, folder).orders))


def churn_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """KPI 7 per cleaned customer segment."""
    x = _x(spark, folder)
    return kpis.churn_by_segment(
        _monthly(x), cleaning.clean_customers(x.customers), _subscription_dim(x), cleaning.stage_orders(x.orders)
    )


def churn_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """KPI 7 per cleaned customer country."""
    x = _x(spark, folder)
    return kpis.churn_by_country(
        _monthly(x), cleaning.clean_customers(x.customers), _subscription_dim(x), cleaning.stage_orders(x.orders)
    )


def expansion_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Per join-month cohort and month through 2024-12: clients with MRR, the cohort's MRR and its change."""
    x = _x(spark, folder)
    return kpis.cohort_mrr_expansion(marts.customer_dim(cleaning.clean_customers(x.customers)), _monthly(x), THROUGH)


def top_clients_by_mrr(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest clients by MRR each month and their share of the month's MRR."""
    return kpis.top_clients_by_mrr(_monthly(_x(spark, folder)), 10)


def at_risk_by_expiry_month(spark: SparkSession, folder: str) -> DataFrame:
    """At-risk subscriptions per month of expiry, with the churned among them."""
    return kpis.at_risk_by_expiry_month(_subscription_dim(_x(spark, folder)))


def subscription_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Subscriptions per status class with churned, at-risk and missing-status counts."""
    return kpis.subscription_status_summary(_subscription_dim(_x(spark, folder), keep_raw_status=True))


def documented_active_base(spark: SparkSession, folder: str) -> DataFrame:
    """Subscriptions active by the written definition, per status class."""
    return kpis.documented_active_base(cleaning.stage_subscriptions(_x(spark, folder).subscriptions, REPORT_DATE), REPORT_DATE)


def retention_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort retention in percent of everyone who joined, without the migration cohort."""
    x = _x(spark, folder)
    return kpis.retention_rates(marts.customer_dim(cleaning.clean_customers(x.customers)), _monthly(x))


def kpi_period_report(spark: SparkSession, folder: str) -> DataFrame:
    """The KPIs for 2024 beside those for 2023, each client counted once a year."""
    x = _x(spark, folder)
    orders = cleaning.stage_orders(x.orders)
    return kpis.kpi_period_report(_monthly(x), _subscription_dim(x), orders, "2024-01-01", "2024-12-01")


def revenue_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Net and gross retention of term-spread MRR against the same month a year before."""
    return retention.revenue_retention(recognition.mrr_spread(_fact(_x(spark, folder)), THROUGH), THROUGH)


def renewal_rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Subscription terms per month of expiry, and the share renewed on time or within the grace period."""
    return retention.renewal_rate_by_month(cleaning.stage_orders(_x(spark, folder).orders), REPORT_DATE)


def deferred_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Month-end schedule of revenue billed for terms not yet served: opening, billed, earned, closing."""
    return finance.deferred_revenue(cleaning.stage_orders(_x(spark, folder).orders), REPORT_DATE)


def forecast_mrr(spark: SparkSession, folder: str) -> DataFrame:
    """Next year's MRR per product category, with last year's forecast beside the outcome."""
    return forecast.forecast_mrr(_fact(_x(spark, folder)), REPORT_DATE)


def recommend_products(spark: SparkSession, folder: str) -> DataFrame:
    """Five products to offer each client, learned up to a year before the report date, and whether it bought them since."""
    x = _x(spark, folder)
    return recommendation.recommend_products(x.orders, cleaning.clean_products(x.products), LEARN_UNTIL)


def mrr_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each month's MRR was known at month end and in the twelve months after, as late lines landed."""
    x = _x(spark, folder)
    return finance.mrr_restatements(x.orders, cleaning.clean_products(x.products))


def link_orders_to_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines exported without a subscription, with the one that adjoining terms suggest."""
    return linking.link_orders_to_subscriptions(dedup_orders(spark, folder))


def score_renewal_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Terms expiring from 2024 on with their estimated chance of renewal, learned from earlier terms."""
    return renewal_risk.score_renewal_risk(_fact(_x(spark, folder)), "2024-01-01", REPORT_DATE)


def subscription_base_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Running subscriptions at the start and end of each month, with those gained and lost."""
    return retention.subscription_base_by_month(cleaning.clean_subscriptions(_x(spark, folder).subscriptions), THROUGH)


def churn_by_product_category(spark: SparkSession, folder: str) -> DataFrame:
    """Churned subscriptions and clients per month and product category."""
    x = _x(spark, folder)
    return retention.churn_by_product_category(_subscription_dim(x), _fact(x))


def cross_sell_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Which product categories lead clients on to which others, and after how many months."""
    return retention.cross_sell_paths(_monthly(_x(spark, folder)))


def approx_active_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: exact MRR with approximate distinct clients and ARPU, for very large histories."""
    return kpis.approx_active_clients(_monthly(_x(spark, folder)))


# -- recognition variants ----------------------------------------------------


def mrr_spread(spark: SparkSession, folder: str) -> DataFrame:
    """MRR with each line recognised in every month of its term, through 2024-12."""
    return recognition.mrr_spread(_fact(_x(spark, folder)), THROUGH)


def total_recognized_mrr(spark: SparkSession, folder: str) -> DataFrame:
    """Total term-spread MRR per month."""
    return kpis.total_mrr(recognition.mrr_spread(_fact(_x(spark, folder)), THROUGH))


def calendar_waterfall(spark: SparkSession, folder: str) -> DataFrame:
    """Waterfall over calendar months, with churn to zero and reactivation, reconciling to total MRR."""
    return recognition.calendar_waterfall(_monthly(_x(spark, folder)), THROUGH)


def recognized_mrr_waterfall(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar waterfall of term-spread MRR."""
    spread = recognition.mrr_spread(_fact(_x(spark, folder)), THROUGH)
    return recognition.calendar_waterfall(spread, THROUGH)


def mrr_net_of_refunds(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly MRR with recurring refunds netted in the month recorded."""
    return recognition.mrr_net_of_refunds(_fact(_x(spark, folder)))


def net_total_mrr(spark: SparkSession, folder: str) -> DataFrame:
    """Total MRR per month net of recurring refunds."""
    return kpis.total_mrr(recognition.mrr_net_of_refunds(_fact(_x(spark, folder))))


# -- checks ------------------------------------------------------------------


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Staging order rows with a required column null (rule check)."""
    return checks.check_not_null(cleaning.stage_orders(_x(spark, folder).orders))


def _unique_relations(x: Exports) -> dict[str, tuple[DataFrame, str]]:
    customers = cleaning.clean_customers(x.customers)
    products = cleaning.clean_products(x.products)
    subs = cleaning.stage_subscriptions(x.subscriptions, REPORT_DATE)
    return {
        "stg_customers": (customers, "client_id"),
        "dim_customers": (marts.customer_dim(customers), "client_id"),
        "stg_products": (products, "product_id"),
        "dim_products": (marts.product_dim(products), "product_id"),
        "stg_subscriptions": (subs, "subscription_id"),
        "dim_subscriptions": (marts.subscription_dim(subs, REPORT_DATE), "subscription_id"),
    }


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated ids in the staging relations and dimensions (rule check)."""
    return checks.check_unique(_unique_relations(_x(spark, folder)))


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Subscriptions with a status class outside the six accepted ones (rule check)."""
    return checks.check_accepted_values(cleaning.stage_subscriptions(_x(spark, folder).subscriptions, REPORT_DATE))


def check_mrr_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly MRR rows with negative MRR (rule check)."""
    return checks.check_mrr_non_negative(_monthly(_x(spark, folder)))


def check_valid_price(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue-valid lines at or below the placeholder price (rule check)."""
    return checks.check_valid_price(cleaning.stage_orders(_x(spark, folder).orders))


def check_clients_exist(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly MRR rows whose client has no customer record (rule check)."""
    x = _x(spark, folder)
    return checks.check_clients_exist(_monthly(x), marts.customer_dim(cleaning.clean_customers(x.customers)))


def _all_relations(x: Exports) -> dict[str, DataFrame]:
    stg = build.stage(x, REPORT_DATE)
    fact = marts.order_fact(stg.orders, stg.products)
    monthly = marts.mrr_monthly(fact)
    rel = stg.by_name()
    rel.update(
        {
            "dim_customers": marts.customer_dim(stg.customers),
            "dim_products": marts.product_dim(stg.products),
            "dim_subscriptions": marts.subscription_dim(stg.subscriptions, REPORT_DATE),
            "fct_orders": fact,
            "fct_mrr_monthly": monthly,
            "fct_mrr_waterfall": marts.mrr_waterfall(marts.mrr_movements(monthly)),
        }
    )
    return rel


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 26 rules over relations computed in one query.

    The staging orders, fact and monthly mart feed several rules each; Spark
    reuses their shuffles inside the single plan instead of recomputing them.
    """
    return checks.quality_report(_all_relations(_x(spark, folder)))


def reconcile_mrr(spark: SparkSession, folder: str) -> DataFrame:
    """Grain keys where monthly MRR and the sum of its order lines disagree."""
    x = _x(spark, folder)
    fact = _fact(x)
    return checks.reconcile_mrr(fact, marts.mrr_monthly(fact))


def hierarchy_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Product hierarchy members mapped to more than one parent."""
    return checks.hierarchy_conflicts(cleaning.clean_products(_x(spark, folder).products))


def ordercode_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Order codes carrying several deduplicated lines (splits and repricings)."""
    return checks.ordercode_splits(cleaning.stage_orders(_x(spark, folder).orders))


def order_issue_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of each known defect among raw order lines."""
    return checks.order_issue_report(_x(spark, folder).orders)


# -- profiling ---------------------------------------------------------------


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Type, row count and non-null count per raw order column."""
    return profiling.column_profile(_x(spark, folder).orders)


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles and max of the numeric order columns."""
    return profiling.numeric_summary(_x(spark, folder).orders)


def approx_numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric summary of price and quantity with approximate quartiles."""
    return profiling.approx_numeric_summary(_x(spark, folder).orders)


def text_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null, distinct, most frequent value and its frequency per catalogue column."""
    return profiling.text_summary(_x(spark, folder).products)


def date_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, min, quartiles and max of the subscription dates, as instants."""
    return profiling.date_summary(_x(spark, folder).subscriptions, ["creation_date", "start_date", "expire_date"])


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequencies and shares of raw customer segments."""
    return profiling.value_counts(_x(spark, folder).customers, "segment")


def largest_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the ten largest contract terms."""
    orders = _x(spark, folder).orders
    return profiling.largest_value_counts(orders, F.col("duration_months").try_cast("double"), 10)


def placeholder_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Placeholder-priced lines per raw product category text."""
    x = _x(spark, folder)
    return profiling.placeholder_by_category(x.orders, x.products)


def predicate_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Lines at the placeholder price, with zero quantity, both, and each alone."""
    return profiling.predicate_overlap(
        _x(spark, folder).orders, F.col("productprice") == 0.01, F.col("quantity") == 0
    )


def expiry_split(spark: SparkSession, folder: str) -> DataFrame:
    """Subscriptions not yet expired and already expired at the report date."""
    return profiling.expiry_split(_x(spark, folder).subscriptions, REPORT_DATE)


def unexpired_status_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Raw status frequencies among unexpired subscriptions."""
    return profiling.unexpired_status_mix(_x(spark, folder).subscriptions, REPORT_DATE)


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Product and subscription ids named by order lines but missing from their exports."""
    x = _x(spark, folder)
    return profiling.orphan_keys(x.orders, x.products, x.subscriptions)


def explore_raw_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the four exports before modelling, as one long table of figures.

    Rows are (export, profile, item, metric, value): column profiles of every
    export, numeric summaries of the order columns, the defect counts of the
    order lines, the placeholder/zero-quantity overlap, the expiry split of
    subscriptions, orphan keys of each kind, text summaries of the catalogue,
    subscription date summaries (as microseconds since the epoch), segment
    frequencies, the largest contract terms, placeholder lines per raw
    category and the raw status mix of unexpired subscriptions.
    """
    x = _x(spark, folder)

    def rows(df: DataFrame, export: str, profile: str, item: str, metrics: list[str]) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
        return df.select(
            F.lit(export).alias("export"), F.lit(profile).alias("profile"), F.col(item).cast("string").alias("item"), F.inline(pairs)
        )

    parts = [
        rows(profiling.column_profile(x.table(n)), n, "column_profile", "column_name", ["row_count", "non_null_count"])
        for n in ("order_export", "customer_export", "product_export", "subscription_export")
    ]
    numeric = profiling.numeric_summary(x.orders).withColumn("item", F.concat_ws(":", "scope", "column_name"))
    parts.append(rows(numeric, "order_export", "numeric_summary", "item", ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]))
    parts.append(rows(checks.order_issue_report(x.orders), "order_export", "issues", "issue", ["lines", "share_pct"]))
    overlap = profiling.predicate_overlap(x.orders, F.col("productprice") == 0.01, F.col("quantity") == 0).withColumn(
        "item", F.lit("placeholder_price:zero_quantity")
    )
    parts.append(rows(overlap, "order_export", "predicate_overlap", "item", ["total_rows", "a_rows", "b_rows", "both_rows", "a_only", "b_only"]))
    split = profiling.expiry_split(x.subscriptions, REPORT_DATE).withColumn("item", F.lit("expire_date"))
    parts.append(rows(split, "subscription_export", "expiry_split", "item", ["unexpired", "expired"]))
    orphans = profiling.orphan_keys(x.orders, x.products, x.subscriptions).groupBy("key_name").agg(F.count(F.lit(1)).alias("orphans"))
    parts.append(rows(orphans, "order_export", "orphan_keys", "key_name", ["orphans"]))
    parts.append(rows(profiling.text_summary(x.products), "product_export", "text_summary", "column_name", ["count", "unique", "freq"]))
    dates = profiling.date_summary(x.subscriptions, ["creation_date", "start_date", "expire_date"]).select(
        "column_name", "count", *[F.unix_micros(F.col(c)).alias(c) for c in ("mean", "min", "p25", "p50", "p75", "max")]
    )
    parts.append(rows(dates, "subscription_export", "date_summary_micros", "column_name", ["count", "mean", "min", "p25", "p50", "p75", "max"]))
    segments = profiling.value_counts(x.customers, "segment")
    parts.append(rows(segments, "customer_export", "segment_counts", "value", ["count", "share"]))
    terms = profiling.largest_value_counts(x.orders, F.col("duration_months").try_cast("double"), 10)
    parts.append(rows(terms, "order_export", "largest_terms", "value", ["count"]))
    placeholder = profiling.placeholder_by_category(x.orders, x.products)
    parts.append(rows(placeholder, "order_export", "placeholder_by_raw_category", "product_cat_desc", ["lines"]))
    mix = profiling.unexpired_status_mix(x.subscriptions, REPORT_DATE)
    parts.append(rows(mix, "subscription_export", "unexpired_status_mix", "status", ["count"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- sources, sinks and pipelines ----------------------------------------------


def publish_view_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the cleaned customers as ``stg_customers`` and read them back by name."""
    return publish_view(cleaning.clean_customers(_x(spark, folder).customers), "stg_customers")


def publish_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store monthly MRR as a table, replacing any earlier build, and read it back."""
    return publish_table(_monthly(_x(spark, folder)), _store(spark, "published/fct_mrr_monthly"))


def land_raw_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Store the four raw exports unchanged as bronze tables; rows read and written per export."""
    return build.land_raw_exports(_x(spark, folder), _store(spark, "bronze"))


def build_staging_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the four staging relations by name; their row counts."""
    return build.build_staging_layer(_x(spark, folder), REPORT_DATE)


def build_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Store the six marts, each replacing the last build; their row counts."""
    return build.build_marts(_x(spark, folder), _store(spark, "build_marts"), REPORT_DATE)


def build_and_test(spark: SparkSession, folder: str) -> DataFrame:
    """The rule report of a build, read back from storage also when the run failed on a broken rule.

    :func:`mrrkit.plans.build.build_and_test` and the command line let that failure through.
    """
    store = _store(spark, "build_and_test")
    try:
        return build.build_and_test(_x(spark, folder), store, REPORT_DATE)
    except build.RulesFailed:
        return build.read_quality_report(spark, store)


def refresh_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the marts from lines loaded before the cutoff, then bring them up to date; figures per stored month."""
    store = _store(spark, "refresh_marts")
    earlier = Exports(spark, folder, loaded_before=REFRESH_CUTOFF)
    build.land_orders(earlier, store)
    build.build_marts(earlier, store, REPORT_DATE)
    return build.refresh_marts(_x(spark, folder), REFRESH_CUTOFF, store, REPORT_DATE)


def run_kpi_framework(spark: SparkSession, folder: str) -> DataFrame:
    """Build the marts, then store the ten KPI results for reporting; their row counts."""
    x = _x(spark, folder)
    store = _store(spark, "kpi_framework")
    build.build_marts(x, store, REPORT_DATE).collect()
    return build.run_kpi_framework(spark, store)


def write_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Store the order fact and monthly MRR by month; return monthly MRR read back."""
    x = _x(spark, folder)
    fact = _fact(x)
    fact_path = _store(spark, "partitioned/fct_orders")
    monthly_path = _store(spark, "partitioned/fct_mrr_monthly")
    storage.write_month_partitioned(fact, fact_path, "order_month", storage.FACT_CLUSTER)
    stored_fact = spark.read.parquet(fact_path)
    storage.write_month_partitioned(marts.mrr_monthly(stored_fact), monthly_path, "month_date")
    return incremental.read_monthly(spark, monthly_path)


def write_spread_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Store term-spread MRR by month, clustered by client and category; return it read back.

    Dashboards of recognised revenue then read only the months they show.
    """
    path = _store(spark, "partitioned/fct_mrr_spread")
    storage.write_month_partitioned(recognition.mrr_spread(_fact(_x(spark, folder)), THROUGH), path, "month_date")
    return incremental.read_monthly(spark, path)


def refresh_mrr_months(spark: SparkSession, folder: str) -> DataFrame:
    """Store monthly MRR from lines loaded before the cutoff, then refresh the months later lines touch."""
    x = _x(spark, folder)
    path, landed = _store(spark, "refresh/fct_mrr_monthly"), _store(spark, "refresh/landed_orders")
    products = cleaning.clean_products(x.products)
    is_new = F.col("loaded_at") >= F.lit(REFRESH_CUTOFF).cast("timestamp")
    landing.land_orders(x.orders.filter(~is_new), landed, "earlier", start_over=True)
    incremental.store_monthly(incremental.monthly_from_typed(landing.read_landed(spark, landed), products), path)

    landing.land_orders(x.orders.filter(is_new), landed, "new")
    touched = landing.batch_months(spark, landed, "new")
    months = spark.createDataFrame([(month,) for month in touched], "month_date date")
    incremental.refresh_monthly(landing.read_landed(spark, landed, touched), months, products, path)
    return incremental.read_monthly(spark, path)
