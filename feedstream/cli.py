"""Command-line launchers for the three long-running jobs.

    python -m feedstream publish-text    --statuses DIR --log DIR --keyword K --topic T [--once]
    python -m feedstream publish-records --statuses DIR --log DIR --keyword K [--once]
    python -m feedstream archive         --log DIR --topic T --out DIR --cursors DIR [--mode M] [--once]

Without `--once` a job runs a micro-batch every 20 seconds until it is stopped; with it,
the job processes what is there and exits. Spark settings come from `spark-submit` or
the environment, as for any Spark application.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from feedstream.plans import jobs
from feedstream.sinks.log import DEFAULT_INTERVAL


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feedstream")
    sub = parser.add_subparsers(dest="job", required=True)

    text = sub.add_parser("publish-text", help="publish matching statuses' one-line text to a topic")
    text.add_argument("--topic", required=True)
    records = sub.add_parser("publish-records", help="publish matching statuses as keyed JSON records")
    records.add_argument("--tweets-topic", default="tweets")
    records.add_argument("--info-topic", default="tweets-info")
    for p in (text, records):
        p.add_argument("--statuses", required=True, help="folder (or file) of landed statuses")
        p.add_argument("--log", required=True, help="message log folder")
        p.add_argument("--keyword", required=True)
        p.add_argument("--format", default="parquet", help="of landed files: parquet (default) or json")
        p.add_argument("--checkpoint", help="defaults to <log>/_publisher")

    archive = sub.add_parser("archive", help="append one text line per message of a topic")
    archive.add_argument("--log", required=True)
    archive.add_argument("--topic", required=True)
    archive.add_argument("--out", required=True, help="folder of line files")
    archive.add_argument("--cursors", required=True, help="folder of subscription checkpoints")
    archive.add_argument("--mode", help="exclusive (default), failover or shared, any case")
    archive.add_argument("--workers", type=int)

    for p in (text, records, archive):
        p.add_argument("--once", action="store_true", help="process what is there, then exit")
        p.add_argument("--interval", default=DEFAULT_INTERVAL)
        p.add_argument("--max-files", type=int, help="most landed files that one micro-batch takes")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"feedstream {args.job}").getOrCreate()
    common = {"available_now": args.once, "interval": args.interval, "max_files_per_trigger": args.max_files}
    if args.job == "publish-text":
        query = jobs.publish_tweet_text(
            spark, args.statuses, args.log, keyword=args.keyword, topic=args.topic,
            checkpoint=args.checkpoint, format=args.format, **common,
        )
    elif args.job == "publish-records":
        query = jobs.publish_tweet_records(
            spark, args.statuses, args.log, keyword=args.keyword, tweets_topic=args.tweets_topic,
            info_topic=args.info_topic, checkpoint=args.checkpoint, format=args.format, **common,
        )
    else:
        query = jobs.archive_topic_stream(
            spark, args.log, args.topic, args.out, cursors=args.cursors, mode=args.mode,
            workers=args.workers, **common,
        )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return 0
