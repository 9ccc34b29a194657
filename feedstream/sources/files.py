"""Opening landed Parquet or JSON files as a batch table or as an append-only file stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedstream import paths


FORMATS = ("parquet", "json")
# JSON files hold one object a line; a value of any length is read.
JSON_LIMITS = {name: str(2**31 - 1) for name in ("maxStringLen", "maxNumLen", "maxNestingDepth")}


def open_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    format: str = "parquet",
    stream: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the files at `path` with a fixed schema, in batch or as a file stream.

    Only the schema's columns are read. A stream needs a folder to watch, so a single
    file is watched through its folder, filtered to its name; the stream's checkpoint
    then records which files were processed, so a restart reads only new ones. Files are
    read however old their dates are, so copies that keep dates and late backfills count.
    """
    if format not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}, got {format!r}")
    options = {"lineSep": "\n", **JSON_LIMITS} if format == "json" else {}
    if not stream:
        return spark.read.schema(schema).options(**options).format(format).load(path)
    reader = spark.readStream.schema(schema).options(**options).option("maxFileAge", "36500d").format(format)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if paths.is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


# Most partitions `spread` makes: enough to keep a large cluster busy on one small input
# without flooding it with tiny tasks.
MAX_SPREAD = 512


def spread(df: DataFrame, *, key: str | None = None, min_partitions: int | None = None) -> DataFrame:
    """Give a CPU-heavy step at least one partition per core of the session.

    A scan yields one partition per file split, so a small table or one large row group
    can leave a costly step (JSON decoding, matching many rules) on a single core. Only
    then is the input spread, round-robin by default: a hash of a key would send every
    copy of a hot key (say, one message redelivered a great many times) to one task, while
    round-robin splits any group evenly (Spark sorts each input partition first, so a
    retried task gets the same rows). A scan that is already wide enough, as any large
    input is, passes through without a shuffle. Streams pass
    through unchanged. Call it on a scan (or a filter or projection of one): counting the
    partitions of a plan that shuffles would run its earlier stages.
    """
    if df.isStreaming:
        return df
    target = min_partitions or min(df.sparkSession.sparkContext.defaultParallelism, MAX_SPREAD)
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, key) if key else df.repartition(target)
