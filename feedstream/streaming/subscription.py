"""Named, resumable subscriptions of a topic.

A subscription is a streaming query over the log (read at its root, filtered on the
topic) whose name is `<topic>-subscription` and whose checkpoint, under a folder of
subscription cursors, records how far it has read. It starts at the earliest stored
message and, after a stop, continues with the first message it has not committed.

Modes, chosen in any letter case (a missing mode means exclusive):

* exclusive: one active reader; starting a second one with the same name fails and the
  first keeps running.
* failover: a second reader waits until the active one ends, then resumes from the
  stored position.
* shared: the topic is split among `workers` workers; each message goes to exactly one,
  named by the `worker` column (a hash of the message id, so no shuffle is needed and a
  redelivered copy goes to the same worker).
"""

from __future__ import annotations

import contextlib
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import IllegalArgumentException, StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from feedstream.schemas import MESSAGE
from feedstream.sinks.log import DEFAULT_INTERVAL
from feedstream.sources.log import read_messages

MODES = ("exclusive", "failover", "shared")
DEFAULT_MODE = "exclusive"


def reader_name(topic: str) -> str:
    """The name of a topic's subscription reader."""
    return f"{topic}-subscription"


def resolve_mode(mode: str | None) -> str:
    """The mode a setting selects, or ValueError. Case is ignored; spaces are not."""
    if mode is None:
        return DEFAULT_MODE
    if isinstance(mode, str) and mode.lower() in MODES:
        return mode.lower()
    raise ValueError(f"no such subscription mode: {mode!r}")


def mode_used(mode: Column | str) -> Column:
    """Column form of `resolve_mode`: the selected mode, or null when it is rejected."""
    m = F.col(mode) if isinstance(mode, str) else mode
    return F.when(m.isNull(), F.lit(DEFAULT_MODE)).when(F.lower(m).isin(*MODES), F.lower(m))


def check_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Resolve each configured subscription before any reader starts.

    Returns subscription, topic, reader (the reader's name), mode_used and accepted.
    """
    used = mode_used("mode")
    return subscriptions.select(
        "subscription",
        "topic",
        F.concat(F.col("topic"), F.lit("-subscription")).alias("reader"),
        used.alias("mode_used"),
        used.isNotNull().alias("accepted"),
    )


@dataclass(frozen=True)
class Subscription:
    """A validated subscription of one topic of a log."""

    log: str
    topic: str
    cursors: str
    mode: str = DEFAULT_MODE
    workers: int | None = None
    schema: StructType = field(default=MESSAGE)

    @property
    def name(self) -> str:
        return reader_name(self.topic)

    @property
    def checkpoint(self) -> str:
        return f"{self.cursors.rstrip('/')}/{self.name}"

    def messages(self, spark: SparkSession, *, max_files_per_trigger: int | None = None) -> DataFrame:
        """The topic's messages as a stream; in shared mode with a `worker` column."""
        df = read_messages(
            spark,
            self.log,
            self.topic,
            schema=self.schema,
            stream=True,
            max_files_per_trigger=max_files_per_trigger,
        )
        if self.mode == "shared":
            df = df.withColumn("worker", assign_worker(df, self.workers or 1))
        return df

    def start(
        self,
        output: DataFrame,
        sink: Callable[[DataStreamWriter], StreamingQuery],
        *,
        available_now: bool = False,
        interval: str = DEFAULT_INTERVAL,
        failover_timeout: float | None = None,
    ) -> StreamingQuery:
        """Start the reader: `output` (built from `messages`) written by `sink`.

        `sink` receives the configured DataStreamWriter and starts it, e.g.
        `lambda w: w.format("text").start(path)`.
        """
        spark = output.sparkSession
        holders = lambda: [q for q in spark.streams.active if q.name == self.name]
        if holders() and self.mode != "failover":
            raise RuntimeError(f"{self.name} already has an active reader")
        while True:
            for q in holders():
                # The other reader's failure is its own caller's to handle; here it is just its end.
                with contextlib.suppress(StreamingQueryException):
                    q.awaitTermination(failover_timeout) if failover_timeout else q.awaitTermination()
                if q.isActive:
                    raise TimeoutError(f"{self.name} is still held by another reader")
            try:
                return self._start(output, sink, available_now, interval)
            except IllegalArgumentException as error:
                # Another standby may have started first, and even ended since; this one goes on waiting.
                if self.mode != "failover" or "already active" not in str(error):
                    raise

    def _start(self, output, sink, available_now: bool, interval: str) -> StreamingQuery:
        writer = (
            output.writeStream.queryName(self.name)
            .option("checkpointLocation", self.checkpoint)
            .outputMode("append")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
        return sink(writer)


def assign_worker(df: DataFrame, workers: int) -> Column:
    """The worker (0 to workers - 1) that handles each message of a shared subscription.

    A message is hashed by its message id, so redelivered copies go to one worker; a log
    without message ids (as the publishers here write) is hashed by the message itself.
    """
    content = F.xxhash64(*[F.col(c) for c in ("topic", "key", "value", "publish_time") if c in df.columns])
    ident = (
        F.when(F.col("message_id").isNotNull(), F.xxhash64(F.col("message_id"))).otherwise(content)
        if "message_id" in df.columns
        else content
    )
    return F.pmod(ident, F.lit(workers)).cast("int")


def subscribe(
    log: str,
    topic: str,
    *,
    cursors: str,
    mode: str | None = None,
    workers: int | None = None,
    schema: StructType = MESSAGE,
) -> Subscription:
    """Validate a subscription's settings; nothing is read or written here.

    Raises ValueError for an unknown mode, a missing topic or cursor folder, or a shared
    subscription with fewer than one worker.
    """
    used = resolve_mode(mode)
    if not isinstance(topic, str) or not topic:
        raise ValueError(f"topic must be a non-empty string, got {topic!r}")
    if not isinstance(cursors, str) or not cursors.strip():
        raise ValueError("cursors must be a folder path")
    if used == "shared":
        workers = 1 if workers is None else int(workers)
        if workers < 1:
            raise ValueError(f"a shared subscription needs at least one worker, got {workers}")
    return Subscription(log=log, topic=topic, cursors=cursors, mode=used, workers=workers, schema=schema)
