"""Deliveries that were not acknowledged in time, over several runs of the stream."""

from __future__ import annotations

import datetime

from feedstream.sinks.log import run_to_end
from feedstream.streaming.overdue import ACKNOWLEDGEMENT, DELIVERY, overdue_deliveries_stream, read_overdue

START = datetime.datetime(2026, 11, 1)


def at(minutes):
    return START + datetime.timedelta(minutes=minutes)


def test_each_overdue_delivery_is_reported_once(spark, scratch):
    work = scratch("overdue")

    def land(deliveries, acks):
        spark.createDataFrame([(s, m, at(t)) for s, m, t in deliveries], DELIVERY).coalesce(1).write.mode("append").parquet(f"{work}/given")
        spark.createDataFrame([(s, m, at(t)) for s, m, t in acks], ACKNOWLEDGEMENT).coalesce(1).write.mode("append").parquet(f"{work}/acks")
        run_to_end(
            overdue_deliveries_stream(
                spark, f"{work}/given", f"{work}/acks", f"{work}/table", checkpoint=f"{work}/checkpoint", available_now=True
            )
        )
        rows = read_overdue(spark, f"{work}/table").collect()
        assert all(r.due_at - r.delivered_at == datetime.timedelta(minutes=30) for r in rows)
        return sorted((r.subscription, r.message_id, (r.delivered_at - START).total_seconds() / 60) for r in rows)

    given = [("a", 1, 0), ("a", 1, 0), ("b", 1, 0), ("a", 2, 5), ("a", 3, 5), ("a", None, 5)]
    # Acknowledged: 1 by b alone, 2 at the last moment, 3 a minute too late.
    assert land(given, [("b", 1, 1), ("a", 2, 35), ("a", 3, 36)]) == []  # nobody's wait is over for good
    overdue = [("a", 1, 0), ("a", 3, 5)]
    assert land([("a", 1, 200)], [("z", 9, 200)]) == overdue  # 1 is delivered again and waits anew
    assert land([("z", 9, 400)], [("z", 9, 400)]) == sorted([*overdue, ("a", 1, 200)])
