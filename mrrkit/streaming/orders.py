"""Streaming ingestion of order lines with Structured Streaming.

* :func:`dedup_stream` removes exact duplicate lines as they arrive, keeping
  dedup state only for the lateness the watermark allows.
* :func:`land_deduplicated` lands that stream into a Parquet table; the file
  sink and the checkpoint make the landing exactly-once across restarts.
* :func:`maintain_mrr_table` lands each micro-batch and refreshes the touched
  months of the stored monthly MRR table in ``foreachBatch``, idempotently,
  so a replayed batch after a stop changes nothing.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.functions.parsing import first_of_month
from mrrkit.operators import cleaning, marts
from mrrkit.plans import incremental
from mrrkit.plans.storage import replace_months
from mrrkit.plans.lineage import materialize, releasing
from mrrkit.sources.exports import ORDER_EXPORT

#: How late, in event time (order date), a copy of a line may arrive and still be recognised.
DEFAULT_DELAY = "7 days"

EVENT_TIME = "_event_time"


def read_order_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Order lines arriving as Parquet files in ``landing_dir``, oldest file first."""
    return (
        spark.readStream.schema(ORDER_EXPORT)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .parquet(landing_dir)
    )


def dedup_stream(lines: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Typed, deduplicated order lines of a stream.

    Event time is the order date at midnight UTC. Dedup state for a line is
    dropped once the watermark (latest order date seen minus ``delay``)
    passes it; a copy arriving later than that is dropped as late. Spark drops
    what lies at the watermark too, so the delay is a millisecond longer: a
    line exactly ``delay`` old still lands.
    """
    typed = cleaning.clean_orders(lines).withColumn(EVENT_TIME, F.to_timestamp(F.col("orderdate")))
    return (
        typed.withWatermark(EVENT_TIME, f"{delay} 1 millisecond")
        .dropDuplicates([*cleaning.ORDER_COLUMNS, EVENT_TIME])
        .select(*cleaning.ORDER_COLUMNS)
    )


#: Dedup state lies on the executors' disks, and a checkpoint stores what changed instead of all of it.
#: Keeping count of the remembered lines would cost a further lookup for each one that comes or goes.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _state_on_disk(spark: SparkSession):
    """Settings for a stream that starts inside the block; it keeps them, the session gets its own back."""
    before = {name: spark.conf.get(name, None) for name in STATE_ON_DISK}
    for name, value in STATE_ON_DISK.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def land_deduplicated(lines: DataFrame, sink_dir: str, checkpoint_dir: str, delay: str = DEFAULT_DELAY) -> None:
    """Land the deduplicated stream into ``sink_dir`` until the available input is drained.

    The lines remembered for dedup are kept in RocksDB, so those within the delay need not fit in memory.
    """
    writer = (
        dedup_stream(lines, delay)
        .writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    with _state_on_disk(lines.sparkSession):
        query = writer.start()
    query.awaitTermination()


def landed_schema(spark: SparkSession):
    """Schema of landed (typed) order lines."""
    return cleaning.clean_orders(spark.createDataFrame([], ORDER_EXPORT)).schema


def _not_among(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of ``left`` that no row of ``right`` equals in ``cols``, nulls equal to each other.

    Rows meet by one hash, so they are shuffled and sorted by a single number, and are then compared in full.
    """
    r = right.select(F.xxhash64(*cols).alias("_r_hash"), *[F.col(c).alias(f"_r_{c}") for c in cols])
    cond = F.xxhash64(*[left[c] for c in cols]) == r["_r_hash"]
    for c in cols:
        cond = cond & left[c].eqNullSafe(r[f"_r_{c}"])
    return left.join(r, cond, "left_anti")


class MrrTableMaintainer:
    """``foreachBatch`` handler: land new lines, then refresh the months they touch.

    Landed lines are stored partitioned by order month, so finding repeats
    of a batch's lines and recomputing a month read only the months the
    batch touches. Each distinct line is landed once, also when a batch is
    replayed, so a month is summed without looking for repeats again.
    """

    def __init__(self, products: DataFrame, landed_dir: str, mrr_dir: str):
        self.products = products
        self.landed_dir = landed_dir
        self.mrr_dir = mrr_dir

    def landed(self, spark: SparkSession) -> DataFrame:
        schema = landed_schema(spark).add("order_month", "date")
        return spark.read.schema(schema).parquet(self.landed_dir)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # As many values as the calendar has months; as literals they keep Spark out of all other folders.
        touched = [r.month_date for r in incremental.order_months(batch).collect()]
        months = spark.createDataFrame([(month,) for month in touched], "month_date date")
        in_months = F.col("order_month").isin(touched)
        typed = cleaning.dedup_orders(cleaning.clean_orders(batch)).withColumn("order_month", first_of_month(F.col("orderdate")))
        with releasing():
            new = materialize(_not_among(typed, self.landed(spark).filter(in_months), cleaning.ORDER_COLUMNS), "new-lines")
            new.hint("rebalance", "order_month").write.mode("append").partitionBy("order_month").parquet(self.landed_dir)
            staged = cleaning.flag_revenue_valid(self.landed(spark).filter(in_months).drop("order_month"))
            fresh = materialize(marts.mrr_monthly(marts.order_fact(staged, self.products)), "monthly")
            replace_months(fresh, self.mrr_dir, months, "month_date", incremental.MRR_SCHEMA)


def maintain_mrr_table(
    lines: DataFrame,
    products: DataFrame,
    landed_dir: str,
    mrr_dir: str,
    checkpoint_dir: str,
) -> None:
    """Keep the stored monthly MRR table current as order lines stream in.

    Runs until the available input is drained. Each batch lands its lines
    (dropping exact repeats of lines already landed) and then recomputes
    every month it touches from all landed lines of that month, so the result
    does not depend on batch sizes and a replayed batch changes nothing.
    """
    spark = lines.sparkSession
    spark.createDataFrame([], landed_schema(spark).add("order_month", "date")).write.mode("ignore").partitionBy(
        "order_month"
    ).parquet(landed_dir)
    query = (
        lines.writeStream.foreachBatch(MrrTableMaintainer(products, landed_dir, mrr_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
