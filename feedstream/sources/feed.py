"""The status source: landed feed files read into typed statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedstream.schemas import FEED_STATUS, STATUS
from feedstream.sources.files import open_files


def read_statuses(
    spark: SparkSession,
    path: str,
    *,
    format: str = "parquet",
    stream: bool = False,
    with_received_at: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Statuses from landed Parquet or JSON files, with the fixed eight-field status schema.

    Nothing is filtered or inferred: repeated rows, repeated ids, nulls and late rows pass
    through unchanged. `with_received_at` adds the delivery time of the landed form. As a
    stream, each micro-batch picks up files landed since the last one.
    """
    schema = FEED_STATUS if with_received_at else STATUS
    return open_files(
        spark, path, schema, format=format, stream=stream, max_files_per_trigger=max_files_per_trigger
    )
