"""The text-preparation jobs over a folder of tables, each returning one row per document,
page, piece or neighbour with digests of what the job wrote."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstream import paths
from feedstream.llm import archives, contamination, licences, lines, near_copies, neighbours, packing, quality, repeats, urls
from feedstream.llm.tables import table
from feedstream.sources.files import spread

#: Address rules: host, path, verdict.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

#: Documents that score less are rejected.
GOOD = 0.5


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def judged_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's address judged by `URL_RULES`; what no rule fits is allowed."""
    pages = table(spark, sf_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(pages, rules).drop("url")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each tokenized document lies among sequences of 2048 tokens."""
    pieces = packing.token_pieces(table(spark, sf_dir, "documents"), tokenizer_file())
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    vectors = table(spark, sf_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def unrepeated_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words and more that repeat."""
    left = repeats.remove_repeats(table(spark, sf_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    found = contamination.contamination(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
    digest = F.sha2(F.array_join("items", ","), 256)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), "contaminated"
    )


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents grouped by chains of links between texts that share 80% of their word pairs."""
    return near_copies.near_copies(table(spark, sf_dir, "documents"), shingle=2)


def licensed_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and statements of each document. The score falls by a fifth with each
    rank of the best statement."""
    found = licences.licence_statements(table(spark, sf_dir, "documents"))
    starts = F.transform("phrases", lambda p: p["start"].cast("long"))
    base = F.array_distinct(F.transform("phrases", lambda p: p["label"]))
    own = F.transform("statements", lambda s: s["label"])
    best = F.array_min(F.transform("statements", lambda s: s["rank"]))
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined(base).alias("base_labels"), joined(F.array_union(base, own)).alias("labels"), F.coalesce(1.2 - 0.2 * best, F.lit(0.0)).cast("double").alias("score"),
    )


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many lines each document has, and which of them repeat an earlier line."""
    found = lines.with_repeated_lines(table(spark, sf_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", F.size(lines.lines_of(F.col("text"))).alias("n_lines"), F.size("repeated_lines").alias("n_repeated"), "repeated_lines"
    )


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is a good one, by its words, its page and both."""
    scores = quality.document_scores(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    return scores.withColumn("kept", F.col("score") >= GOOD)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page as its archive record tells: repeated payloads are kept once."""
    pages = spread(table(spark, sf_dir, "pages").select("page_id", "url", "html"))
    marked = archives.with_revisits(pages.select("page_id", "url", F.encode("html", "UTF-8").alias("payload")), id="page_id")
    name = lambda page: F.concat(F.lit("urn:page:"), F.col(page).cast("string")).alias
    folder = paths.scratch_dir(spark, "archives")
    archives.write_archives(marked.select(name("page_id")("record_id"), F.col("url").alias("uri"), "payload", name("refers_to")("refers_to")), folder)
    page = lambda record: F.substring_index(record, ":", -1).cast("long")
    return archives.read_archives(spark, folder).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
