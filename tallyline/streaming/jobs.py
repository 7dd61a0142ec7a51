"""Streaming jobs.

All of them use ``foreachBatch`` with writes that are safe to repeat, so a
micro-batch replayed after a failure (the checkpoint records a batch only after
its sink call returns) neither loses nor doubles rows:

* event ingest and event counts drop repeated ids by Spark's state store, which
  keeps the ids seen so far on disk and restores the state of the batch it replays;
* snapshots rewrite every day from the earliest account or shop fact of a batch on;
* entity state is a stateful aggregation whose updates are idempotent maxima;
* every batch writes into folders of its own, which a replay overwrites.

No watermark is used where late rows must still count, so nothing is dropped
for lateness.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.math import cents
from tallyline.operators.events import clean_events
from tallyline.operators.requests import rate_from_steps, requests_by_step
from tallyline.operators.snapshots import (
    SHOP_KEYS, SHOP_SNAPSHOT_COLUMNS, SHOP_SNAPSHOT_SCHEMA, USER_KEYS, USER_SNAPSHOT_COLUMNS,
    USER_SNAPSHOT_SCHEMA, fold_snapshots, shop_facts, user_facts,
)
from tallyline.schemas import CLEAN_EVENT_COLUMNS
from tallyline.sources.sinks import read_if_written, spread_by_size

CLEAN_EVENT_SCHEMA = ("event_id STRING, event_time TIMESTAMP, event_type STRING, event_metadata STRING, "
                      "caller_entity_id BIGINT, user_id BIGINT, extra_data STRING, partition_key STRING, "
                      "event_date DATE")


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True,
         output_mode: str = "append"):
    writer = (stream.writeStream.foreachBatch(handler).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# Event ingest ---------------------------------------------------------------------------------

class Streams:
    """Streaming queries that belong together and are waited for or stopped as one."""

    def __init__(self, *queries) -> None:
        self.queries = queries

    def awaitTermination(self) -> None:  # named like the method of a single query
        for query in self.queries:
            query.awaitTermination()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def start_event_ingest(events: DataFrame, out_dir: str, available_now: bool = True) -> Streams:
    """Continuously land a raw event stream into the date-partitioned event table.

    The state store holds the id of every event that was accepted, so a batch reads
    no stored events to find repeats, however late they are and whether or not they
    have a time. Rejected rows need no state and go to the quarantine in a stream
    of their own, repeats included.
    """
    accepted, rejected = clean_events(events, dedup=False)

    def land(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch_id", F.lit(batch_id)).persist()
        try:
            (spread_by_size(rows, "event_date", "event_id").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic")
             .partitionBy("event_date", "batch_id").parquet(f"{out_dir}/events"))
        finally:
            rows.unpersist()

    def set_apart(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/rejected/batch_id={batch_id}")

    return Streams(_run(accepted.dropDuplicates(["event_id"]), land, f"{out_dir}/_checkpoint", available_now),
                   _run(rejected, set_apart, f"{out_dir}/_checkpoint_rejected", available_now))


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(CLEAN_EVENT_SCHEMA).parquet(f"{out_dir}/events").select(*CLEAN_EVENT_COLUMNS)


# Daily snapshots -------------------------------------------------------------------------------

BOUNDS_SCHEMA = "lo DATE, hi DATE, batch_id BIGINT"


@dataclass(frozen=True)
class SnapshotKind:
    """What a snapshot stream keeps: how to read its facts, and the table they fold into."""

    facts: Callable[[DataFrame], DataFrame]
    fact_schema: str
    keys: list[str]
    columns: list[str]
    schema: str
    with_name: bool = False


_FACT_TIMES = "day DATE, created TIMESTAMP, deleted TIMESTAMP, event_time TIMESTAMP, batch_id BIGINT"
USERS = SnapshotKind(user_facts, f"id BIGINT, email STRING, {_FACT_TIMES}", USER_KEYS, USER_SNAPSHOT_COLUMNS,
                     USER_SNAPSHOT_SCHEMA)
SHOPS = SnapshotKind(shop_facts, f"id BIGINT, shop_owner_id BIGINT, shop_name STRING, {_FACT_TIMES}", SHOP_KEYS,
                     SHOP_SNAPSHOT_COLUMNS, SHOP_SNAPSHOT_SCHEMA, with_name=True)


def snapshot_batch(batch: DataFrame, out_dir: str, batch_id: int, kind: SnapshotKind) -> None:
    """Fold one batch of events into a daily snapshot table.

    The batch's facts are stored by day first, each batch in folders of its own, so a
    replay overwrites rather than adds. Then every day from the batch's earliest
    fact (or the first new day) to the log's last day is rebuilt from the
    snapshot of the day before plus the facts from that day on; facts of earlier
    days aren't read. Late events that are no facts, such as logins, rebuild nothing.
    """
    spark = batch.sparkSession
    facts = kind.facts(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint")).persist()
    try:
        touched = facts.agg(F.min("day")).first()[0]
        (spread_by_size(facts, "day", "id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "batch_id").parquet(f"{out_dir}/facts"))
    finally:
        facts.unpersist()
    own = batch.agg(F.min(F.to_date("event_time")).alias("lo"), F.max(F.to_date("event_time")).alias("hi"))
    own.write.mode("overwrite").parquet(f"{out_dir}/bounds/batch_id={batch_id}")
    bounds = spark.read.schema(BOUNDS_SCHEMA).parquet(f"{out_dir}/bounds").agg(
        F.min("lo").alias("lo"), F.max("hi").alias("hi"),
        F.max(F.when(F.col("batch_id") < batch_id, F.col("hi"))).alias("prev_hi")).first()
    if bounds.lo is None:
        return
    first_new = bounds.prev_hi + timedelta(days=1) if bounds.prev_hi else bounds.lo
    start = min(first_new, touched or first_new)
    if start > bounds.hi:
        return

    snap_path = f"{out_dir}/snapshots"
    seed = None
    if start > bounds.lo:
        existing = read_if_written(spark, snap_path, kind.schema)
        if existing is not None:
            seed = existing.filter(F.col("snapshot_date") == F.lit(str(start - timedelta(days=1))).cast("date"))
            seed = seed.checkpoint(eager=True)
    stored = read_if_written(spark, f"{out_dir}/facts", kind.fact_schema)
    if stored is None:
        return
    later = stored.filter(F.col("day") >= F.lit(str(start)).cast("date")).drop("batch_id")
    rebuilt = fold_snapshots(later, kind.keys, start, bounds.hi, with_name=kind.with_name, seed=seed)
    rebuilt = rebuilt.select(*kind.columns).persist()
    try:
        (spread_by_size(rebuilt, "snapshot_date", "id").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_date").parquet(snap_path))
    finally:
        rebuilt.unpersist()


def start_snapshots(events: DataFrame, out_dir: str, kind: SnapshotKind, available_now: bool = True):
    """Keep the daily snapshots of ``kind`` (``USERS`` or ``SHOPS``) current from the event stream."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        snapshot_batch(batch, out_dir, batch_id, kind)

    return _run(events, handle, f"{out_dir}/_checkpoint", available_now)


def read_snapshots(spark: SparkSession, out_dir: str, kind: SnapshotKind) -> DataFrame:
    return spark.read.schema(kind.schema).parquet(f"{out_dir}/snapshots").select(*kind.columns)


# Entity state ------------------------------------------------------------------------------------

STATE_SCHEMA = ("entity_type STRING, id BIGINT, pair STRING, created TIMESTAMP, deleted TIMESTAMP, "
                "batch_id BIGINT")


def entity_facts(events: DataFrame) -> DataFrame:
    """User and shop facts as ``(entity_type, id, pair, created, deleted)``."""
    users = user_facts(events).select(F.lit("USER").alias("entity_type"), "id",
                                      F.col("email").alias("pair"), "created", "deleted")
    shops = shop_facts(events).select(F.lit("SHOP").alias("entity_type"), "id",
                                      F.col("shop_owner_id").cast("string").alias("pair"),
                                      "created", "deleted")
    return users.unionByName(shops)


def start_entity_state(events: DataFrame, out_dir: str, available_now: bool = True):
    """Keep per-entity state (greatest creation and deletion per id and pair) in the
    state store; each batch's updated rows land in that batch's folder."""
    state = (entity_facts(events).groupBy("entity_type", "id", "pair")
             .agg(F.max("created").alias("created"), F.max("deleted").alias("deleted")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{out_dir}/updates/batch_id={batch_id}"))
    return _run(state, handle, f"{out_dir}/_checkpoint", available_now, output_mode="update")


def read_entity_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current state: the latest update per key, then active when any pair is open."""
    updates = spark.read.schema(STATE_SCHEMA).parquet(f"{out_dir}/updates")
    latest = updates.groupBy("entity_type", "id", "pair").agg(F.max("deleted").alias("deleted"))
    return latest.groupBy("entity_type", "id").agg(F.bool_or(F.col("deleted").isNull()).alias("active"))


# Request counts ----------------------------------------------------------------------------------

COUNT_SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP, status_code INT, count BIGINT, batch_id BIGINT"


def start_status_counts(requests: DataFrame, out_dir: str, width: str = "1 minute",
                        available_now: bool = True):
    """Tumbling counts per window and status code; each batch writes its partial counts."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        w = F.window("event_time", width)
        (batch.groupBy(w.start.alias("window_start"), w.end.alias("window_end"), "status_code")
         .agg(F.count(F.lit(1)).alias("count"))
         .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{out_dir}/partials/batch_id={batch_id}"))
    return _run(requests, handle, f"{out_dir}/_checkpoint", available_now)


def read_status_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    partials = spark.read.schema(COUNT_SCHEMA).parquet(f"{out_dir}/partials")
    return (partials.groupBy("window_start", "window_end", "status_code")
            .agg(F.sum("count").cast("bigint").alias("count")))


# Request rates -----------------------------------------------------------------------------------

STEP_SCHEMA = "_step TIMESTAMP, endpoint STRING, _requests BIGINT, batch_id BIGINT"


def start_request_rates(requests: DataFrame, out_dir: str, errors_only: bool = False,
                        available_now: bool = True):
    """Requests (or server errors only) per minute and endpoint, from which the sliding
    rates are added up when they are read. Each batch writes its counts to its own
    folder, so a replayed batch overwrites itself and late rows count in their own minute."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(F.col("status_code").between(500, 599)) if errors_only else batch
        (requests_by_step(rows).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{out_dir}/partials/batch_id={batch_id}"))
    return _run(requests, handle, f"{out_dir}/_checkpoint", available_now)


def read_request_rates(spark: SparkSession, out_dir: str, by_endpoint: bool = True) -> DataFrame:
    """Requests per second in sliding five-minute windows, overall and, if asked for, per endpoint."""
    steps = spark.read.schema(STEP_SCHEMA).parquet(f"{out_dir}/partials")
    return rate_from_steps(steps, by_endpoint)


# Distinct events per day and type -----------------------------------------------------------------

DAY_TYPE_SCHEMA = "event_date DATE, event_type STRING, n BIGINT, batch_id BIGINT"


def start_event_counts(events: DataFrame, out_dir: str, available_now: bool = True):
    """Distinct event ids per UTC date and stored type, kept current from the event stream.

    The state store lets each id through once, whatever the delay of its copies and
    whether or not they have a time. Each batch writes the counts of its new ids into
    its own folder.
    """
    fresh = (events.select("event_id", F.to_date("event_time").alias("event_date"), "event_type")
             .dropDuplicates(["event_id"]))

    def handle(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("event_date", "event_type").agg(F.count(F.lit(1)).alias("n"))
         .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{out_dir}/partials/batch_id={batch_id}"))
    return _run(fresh, handle, f"{out_dir}/_checkpoint", available_now)


def read_event_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    partials = spark.read.schema(DAY_TYPE_SCHEMA).parquet(f"{out_dir}/partials")
    return (partials.groupBy("event_date", "event_type")
            .agg(F.sum("n").cast("bigint").alias("count")))


# Unpaid orders ------------------------------------------------------------------------------------

ORDER_STATE_SCHEMA = ("order_id BIGINT, placed STRUCT<shop_id: BIGINT, ordered_time: TIMESTAMP, status: STRING, total: DECIMAL(20,2)>, "
                      "payments ARRAY<STRUCT<completed_time: TIMESTAMP, amount: DECIMAL(20,2)>>, latest TIMESTAMP, batch_id BIGINT")


def start_unpaid_orders(orders: DataFrame, payments: DataFrame, out_dir: str, available_now: bool = True):
    """Bring orders and their completed payments together as they arrive, in whatever order.

    The state store holds an order with its few payments, or payments that came before
    their order. Each batch writes the orders it changed into its own folder.
    """
    placed = orders.select(
        F.col("id").alias("order_id"), F.struct("shop_id", "ordered_time", "status", cents("total_amount").alias("total")).alias("placed"),
        F.lit(None).cast("struct<completed_time: timestamp, amount: decimal(20,2)>").alias("payment"), "event_time")
    completed = (F.col("status") == "COMPLETED") & F.col("completed_time").isNotNull()
    paid = payments.select(
        "order_id", F.lit(None).cast(placed.schema["placed"].dataType).alias("placed"),
        F.when(completed, F.struct("completed_time", cents("amount").alias("amount"))).alias("payment"), "event_time")
    state = (placed.unionByName(paid).groupBy("order_id")
             .agg(F.max("placed").alias("placed"), F.collect_list("payment").alias("payments"), F.max("event_time").alias("latest")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{out_dir}/updates/batch_id={batch_id}"))
    return _run(state, handle, f"{out_dir}/_checkpoint", available_now, output_mode="update")


def read_unpaid_orders(spark: SparkSession, out_dir: str, hours: int = 72) -> DataFrame:
    """Orders that weren't paid in full within ``hours``, as far as that time has passed by the latest row."""
    updates = spark.read.schema(ORDER_STATE_SCHEMA).parquet(f"{out_dir}/updates")
    now = updates.agg(F.max("latest")).first()[0]
    orders = (updates.groupBy("order_id").agg(F.max_by(F.struct("placed", "payments"), "batch_id").alias("_now"))
              .select("order_id", "_now.placed.*", "_now.payments")
              .withColumn("due_time", F.col("ordered_time") + F.make_dt_interval(hours=F.lit(hours))))
    in_time = F.filter("payments", lambda p: p["completed_time"] <= F.col("due_time"))
    paid = F.aggregate(in_time, F.lit(0).cast("decimal(20,2)"), lambda total, p: (total + p["amount"]).cast("decimal(20,2)"))
    return (orders.withColumn("_paid", paid)
            .filter((F.col("status") != "CANCELLED") & (F.col("due_time") <= F.lit(now)) & (F.col("_paid") < F.col("total")))
            .select("order_id", "shop_id", "due_time", F.col("_paid").cast("double").alias("paid"),
                    (F.col("total") - F.col("_paid")).cast("double").alias("missing")))
