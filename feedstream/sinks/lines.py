"""Line files: each value written verbatim in UTF-8, followed by a line feed.

Nothing is escaped, so a value holding a line feed spans several lines. Read the folder
back with a line feed as the only separator, so a carriage return stays in its line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedstream import paths
from feedstream.sinks.log import DEFAULT_INTERVAL
from feedstream.sinks.owner import claim


def _check_path(path: str) -> None:
    if not isinstance(path, str) or not path.strip():
        raise ValueError("output path must be a non-empty string")


def _as_line(value: Column | str) -> Column:
    c = F.col(value) if isinstance(value, str) else value
    return F.coalesce(c, F.lit("")).alias("value")


def write_lines(df: DataFrame, path: str, *, value: Column | str = "value") -> None:
    """Write one line per row to the folder `path`, replacing its earlier contents.

    Only earlier output is replaced: a folder holding other files is refused. A null
    value gives an empty line. Spark's text writer emits UTF-8 whatever the
    platform charset, and each task writes its own file, so nothing passes one machine.
    """
    _check_path(path)
    paths.check_replaceable(df.sparkSession, path)
    df.select(_as_line(value)).write.mode("overwrite").option("lineSep", "\n").text(path)


def write_topic_lines(df: DataFrame, path: str, *, value: Column | str = "value") -> None:
    """Write the lines of every topic in one pass, one sub-folder per topic."""
    _check_path(path)
    paths.check_replaceable(df.sparkSession, path)
    (
        df.select("topic", _as_line(value))
        .write.mode("overwrite")
        .partitionBy("topic")
        .option("lineSep", "\n")
        .text(path)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a folder written by the functions here, as column `value`."""
    return spark.read.option("lineSep", "\n").text(path)


def read_topic_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a per-topic folder, as columns topic and value.

    Spark keeps empty names in the folder of missing ones. A log has no missing topics, so
    that folder holds the empty one.
    """
    return (
        spark.read.schema("value STRING, topic STRING")
        .option("lineSep", "\n")
        .text(path)
        .select(F.coalesce("topic", F.lit("")).alias("topic"), "value")
    )


def append_lines(
    stream: DataFrame,
    path: str,
    *,
    checkpoint: str,
    query_name: str | None = None,
    available_now: bool = False,
    interval: str = DEFAULT_INTERVAL,
    value: Column | str = "value",
) -> StreamingQuery:
    """Start a query appending one line per streamed row to `path`, per committed batch."""
    _check_path(path)
    claim(stream.sparkSession, path, checkpoint)
    writer = (
        stream.select(_as_line(value))
        .writeStream.format("text")
        .option("lineSep", "\n")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start(path)
