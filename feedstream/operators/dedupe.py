"""Collapsing repeated deliveries: of the feed (by post id) and of the log (by message id)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Order in which the deliveries of one post are ranked; the greatest wins.
DELIVERY_ORDER = ["received_at", "favorite_count", "retweet_count"]


def latest_status(statuses: DataFrame, *, key: str = "id") -> DataFrame:
    """One row per post id: the most recently delivered row, with its columns unchanged.

    Rows rank by received_at, then favorite_count, then retweet_count, nulls lowest; the
    remaining columns only break exact ties, so the result is deterministic.

    This is one aggregation, `max(struct(...))` per id, so Spark merges the deliveries of
    an id inside each map task before the shuffle: an id repeated many times costs one
    row per task in the exchange, not one per delivery.
    """
    columns = statuses.columns
    rest = [c for c in columns if c not in DELIVERY_ORDER and c != key]
    best = F.max(F.struct(*DELIVERY_ORDER, *rest)).alias("_best")
    return statuses.groupBy(key).agg(best).select(
        *[F.col(key) if c == key else F.col(f"_best.{c}") for c in columns]
    )


def drop_redeliveries(messages: DataFrame, *, key: str = "message_id") -> DataFrame:
    """One row per message id. Redelivered copies are identical, so nothing is lost.

    Works on batch and streaming DataFrames; on a stream the seen ids are kept in the
    query's checkpointed state, so a copy arriving in a later micro-batch, or after a
    restart, is not emitted again.
    """
    return messages.dropDuplicates([key])
