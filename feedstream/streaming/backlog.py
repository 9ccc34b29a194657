"""What each subscription has been given, and how many stored messages it has not read yet."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedstream.streaming.subscription import check_subscriptions


def recording_deliveries(table: str, subscription: str, write: Callable[[DataFrame], None]) -> Callable[[DataStreamWriter], StreamingQuery]:
    """A sink for `Subscription.start` that writes each micro-batch and then records it in `table`.

    `write` gets the micro-batch. Once it returns, a row of subscription, message_id and
    delivered_at is appended for each of its messages. A stop in between repeats the
    micro-batch, so a message may be recorded twice, as it may be delivered twice.
    """

    def deliver(batch: DataFrame, _: int) -> None:
        write(batch)
        given = batch.select(F.lit(subscription).alias("subscription"), "message_id", F.current_timestamp().alias("delivered_at"))
        given.write.mode("append").parquet(table)

    return lambda writer: writer.foreachBatch(deliver).start()


def topic_backlog(messages: DataFrame, subscriptions: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per configured subscription: stored messages of its topic, delivered ones, and backlog.

    Returns subscription, topic, reader, mode_used, accepted, stored (different message ids of
    the topic), delivered (those of them that `deliveries` names for the subscription) and backlog
    (stored minus delivered). Deliveries of other topics' messages, of messages no longer
    stored and to other names don't count. Messages without an id count as stored, one for
    each row, and never as delivered.

    Only ids and topics are read. Copies are merged before they are shuffled, and messages meet
    their deliveries by id, so a topic with most of the log is spread over all tasks.
    """
    checked = check_subscriptions(subscriptions)
    without_id = F.count_if(F.col("message_id").isNull())
    stored = messages.groupBy("topic").agg((F.count_distinct("message_id") + without_id).alias("stored"))
    names = checked.select("subscription", "topic").distinct()
    given = deliveries.select("subscription", "message_id").distinct().join(names, "subscription")
    known = messages.select("topic", "message_id").distinct()
    delivered = given.join(known, ["topic", "message_id"]).groupBy("subscription", "topic").agg(F.count("*").alias("delivered"))
    found = checked.join(stored, "topic", "left").join(delivered, ["subscription", "topic"], "left")
    count = lambda name: F.coalesce(name, F.lit(0))
    return found.select(
        "subscription", "topic", "reader", "mode_used", "accepted",
        count("stored").alias("stored"), count("delivered").alias("delivered"), (count("stored") - count("delivered")).alias("backlog"),
    )
