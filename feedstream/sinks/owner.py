"""One writer for each output folder of a streaming job."""

from __future__ import annotations

from pyspark.sql import SparkSession

from feedstream import paths

OWNER_MARKER = "_publisher_checkpoint"


def claim(spark: SparkSession, folder: str, checkpoint: str) -> None:
    """Make the query of `checkpoint` the folder's only writer, or refuse.

    Two streams into one folder cannot work: commits are numbered by micro-batch id, and a
    second query starting again at batch 0 would be silently skipped as "already
    committed". A folder holding files of anyone else is refused too, because a reader of a
    streamed folder would never see them.
    """
    checkpoint = checkpoint.rstrip("/")
    marker = f"{folder.rstrip('/')}/{OWNER_MARKER}"
    owner = paths.read_small_text(spark, marker)
    if owner is None:
        if paths.exists(spark, f"{folder.rstrip('/')}/_spark_metadata") or any(
            not n.startswith(("_", ".")) for n in paths.list_names(spark, folder)
        ):
            raise ValueError(f"{folder} already holds data of another writer; use a new folder")
        paths.write_small_text(spark, marker, checkpoint)
    elif owner != checkpoint:
        raise ValueError(f"{folder} is written by the query checkpointed at {owner}")
