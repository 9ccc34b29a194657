"""Find delivered messages that their reader did not acknowledge in time, so that they can be sent again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructType, TimestampType

from feedstream.sinks.log import DEFAULT_INTERVAL
from feedstream.sinks.owner import claim
from feedstream.sources.files import open_files

DELIVERY = StructType().add("subscription", StringType()).add("message_id", LongType()).add("delivered_at", TimestampType())
ACKNOWLEDGEMENT = StructType().add("subscription", StringType()).add("message_id", LongType()).add("acknowledged_at", TimestampType())
OVERDUE = StructType(DELIVERY.fields[:]).add("due_at", TimestampType())


def overdue_deliveries_stream(
    spark: SparkSession,
    deliveries: str,
    acknowledgements: str,
    table: str,
    *,
    checkpoint: str,
    timeout: str = "30 minutes",
    lateness: str = "1 hour",
    available_now: bool = False,
    interval: str = DEFAULT_INTERVAL,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append to `table` every delivery that its subscription did not acknowledge within `timeout`.

    Both inputs are folders of Parquet files, read as they land. A delivery is acknowledged by a row
    of the same subscription and message id from its own time up to `timeout` later. Without
    one it is reported once, with due_at, the end of its wait; also after a restart. A message that is then
    delivered again waits anew, so it is reported once for each timeout. Equal deliveries are
    one, and those with a null are ignored. Read the table with `read_overdue`.

    Time is that of the rows: a delivery is reported when both inputs have come `lateness` past
    the end of its wait, so rows may land that much out of order. Until then it is kept in the
    query's checkpointed state. Each delivery has a key of its own, so a busy reader is spread
    over all tasks.
    """
    root = table.rstrip("/")
    claim(spark, root, checkpoint)
    read = lambda path, schema: open_files(spark, path, schema, stream=True, max_files_per_trigger=max_files_per_trigger)
    given = read(deliveries, DELIVERY).dropna().withWatermark("delivered_at", lateness).dropDuplicates(DELIVERY.names)
    acks = read(acknowledgements, ACKNOWLEDGEMENT).withWatermark("acknowledged_at", lateness)
    acks = acks.select(F.col("subscription").alias("by"), F.col("message_id").alias("of"), "acknowledged_at")
    due = F.col("delivered_at") + F.expr(f"interval {timeout}")
    in_time = F.col("acknowledged_at").between(F.col("delivered_at"), due)
    same = (F.col("subscription") == F.col("by")) & (F.col("message_id") == F.col("of"))
    writer = (
        given.join(acks, same & in_time, "left_outer")
        .where(F.col("acknowledged_at").isNull())
        .select(*DELIVERY.names, due.alias("due_at"))
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .queryName(f"overdue[{root}]")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start(root)


def read_overdue(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(OVERDUE).parquet(table)
