"""Alerts for orders that pass their promised date undelivered, from a stream of
order and delivery messages.

Messages come in any order, so time is what they say: the clock stands at the
latest stamp read so far. A stateful aggregation keeps what is known of each order
and gives every batch the orders that changed. Those go into a table by the month
of their promise. A batch then looks only at the months of changed orders and at
those that the clock has just passed, and sets these months' alerts anew.

No watermark is set, since a message may come months late and still disprove an
alert; the state holds one small row for each order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..sources import latest_version, replace_table, stored_table
from ..sources.partitioned import PART, MonthPartitionedTable, month_key
from ..sources.scratch import ScratchTables, path_exists
from .jobs import start_job

PROMISE, ARRIVAL = "order_estimated_delivery_date", "order_delivered_customer_date"
MESSAGE = T.StructType([
    T.StructField("order_id", T.StringType()), T.StructField("stamp", T.TimestampNTZType()),
    T.StructField("customer_id", T.StringType()), T.StructField(PROMISE, T.TimestampNTZType()),  # of order messages
    T.StructField(ARRIVAL, T.TimestampNTZType())])  # of delivery messages
ORDER = T.StructType([f for f in MESSAGE if f.name != "stamp"])


class OverdueAlerts:
    """The stored orders, current alerts, clock and log of one alert job."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.orders = MonthPartitionedTable(spark, f"{self.path}/orders", ORDER)
        self.alerts = MonthPartitionedTable(spark, f"{self.path}/alerts", ORDER)

    def current(self) -> DataFrame:
        """A row for each overdue order, with its delivery if it has come."""
        return self.alerts.read()

    def clock(self):
        if latest_version(self.spark, f"{self.path}/clock") is None:
            return None
        return stored_table(self.spark, f"{self.path}/clock").first()["clock"]

    def log(self) -> DataFrame:
        """Every alert ``raised`` or ``withdrawn``, with the batch that did it."""
        return self.spark.read.schema("order_id string, event string, batch long").parquet(f"{self.path}/log")

    def take_in(self, changed: DataFrame, batch: int) -> None:
        """Bring the alerts up to date with the orders that a batch changed.

        The clock is stored last and a batch's log only once, so a batch that
        broke off can be repeated: it does what is left and raises nothing twice.
        """
        before = self.clock()
        clock = changed.agg(F.max("stamp").alias("clock")).first()["clock"]
        clock = max((t for t in (before, clock) if t is not None), default=None)

        known = changed.where(F.col(PROMISE).isNotNull()).select(*ORDER.fieldNames(), month_key(PROMISE).alias(PART))
        months = known.select(PART).distinct()
        self.orders.replace_partitions(
            self.orders.in_months(months).join(known, "order_id", "left_anti").unionByName(known))
        if clock is None:
            return

        now = F.lit(clock).cast("timestamp_ntz")
        passed = F.col(PART) <= month_key(now)
        if before is not None:
            passed &= F.col(PART) >= month_key(F.lit(before).cast("timestamp_ntz"))
        months = months.union(self.orders.stored().where(passed).select(PART)).distinct()
        in_time = F.coalesce(F.col(ARRIVAL) <= F.col(PROMISE), F.lit(False))
        due = self.orders.in_months(months).where((F.col(PROMISE) < now) & ~in_time)
        self._log_changes(self.alerts.in_months(months), due, batch)
        self.alerts.replace_partitions(due, months)
        replace_table(self.spark.createDataFrame([(clock,)], "clock timestamp_ntz"), f"{self.path}/clock")

    def _log_changes(self, old: DataFrame, new: DataFrame, batch: int) -> None:
        path = f"{self.path}/log/batch={batch}"
        if not path_exists(self.spark, f"{path}/_SUCCESS"):  # which Spark writes last
            raised = new.join(old, "order_id", "left_anti").select("order_id", F.lit("raised").alias("event"))
            withdrawn = old.join(new, "order_id", "left_anti").select("order_id", F.lit("withdrawn").alias("event"))
            raised.union(withdrawn).write.mode("overwrite").parquet(path)


def overdue_alerts_stream(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the alerts under ``path`` current from a stream of ``MESSAGE`` rows.

    An order message names the customer and the promised date, a delivery
    message the delivery; of several deliveries the first counts. An order is
    overdue once the clock is later than its promise, unless a delivery by then
    has been read; if one is read afterwards, the alert is withdrawn.
    """
    orders = messages.groupBy("order_id").agg(
        F.max("customer_id").alias("customer_id"), F.max(PROMISE).alias(PROMISE), F.min(ARRIVAL).alias(ARRIVAL),
        F.max("stamp").alias("stamp"))
    alerts = OverdueAlerts(messages.sparkSession, path)

    def take_in(batch: DataFrame, number: int) -> None:
        with ScratchTables(batch.sparkSession, f"{alerts.path}/batches") as tables:
            alerts.take_in(tables.store(batch), number)

    return start_job(orders, take_in, checkpoint, "update", trigger)
