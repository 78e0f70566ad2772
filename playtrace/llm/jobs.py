"""Corpus jobs of ``(spark, root) -> DataFrame`` over the tables under ``root``.

The token vocabulary is read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrace.llm import decontaminate, importance, language, lines, near_duplicates, packing, prefixes, quality, search, sharding, toxicity, url_rules
from playtrace.llm.tables import read

RANK_FILE = "byte_bpe_50k.tiktoken"
# Hosts (subdomains included), path prefixes and verdicts of the site policy.
SITE_RULES = """VALUES
    ('net', '/', 'block'),
    ('example.net', '/en/', 'allow'),
    ('example.com', '/de/', 'block'),
    ('org', '/fr/', 'allow')
AS rules(host, path, verdict)"""


def token_ranks(folder: str | None = None) -> bytes:
    return Path(folder or os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes()


def deduplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that repeat in the corpus, exactly or nearly."""
    return lines.deduplicate_lines(read(spark, root, "documents")).select("doc_id", "text", "lines_removed")


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """A calibrated quality score of every document."""
    return quality.score_quality(read(spark, root, "documents"), read(spark, root, "labels"))


def find_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is benchmark text, and a digest of the items found."""
    found = decontaminate.find_items(read(spark, root, "documents"), read(spark, root, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(names.cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2048 tokens."""
    return packing.pack_documents(read(spark, root, "documents"), token_ranks())


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-copies that every document is in."""
    return near_duplicates.near_duplicate_groups(read(spark, root, "documents"))


def judge_urls(spark: SparkSession, root: str) -> DataFrame:
    """What the site policy says of every page."""
    return url_rules.judge_urls(read(spark, root, "pages"), spark.sql(f"SELECT * FROM {SITE_RULES}"))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in one of eight balanced shards."""
    return sharding.balanced_shards(read(spark, root, "documents"), token_ranks())


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return search.top_k(read(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document."""
    return language.identify_languages(read(spark, root, "documents"), token_ranks())


def draw_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's."""
    return importance.draw_by_importance(read(spark, root, "documents"), read(spark, root, "benchmark"))


def shared_beginnings(spark: SparkSession, root: str) -> DataFrame:
    """The prefix trie of the conversations, each beginning like the first of its group of five."""
    turns = prefixes.numbered_turns(read(spark, root, "conversations"))
    return prefixes.prefix_trie(prefixes.grafted(turns, family=5, most=8))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score of every document, disguised words included."""
    return toxicity.score_toxicity(read(spark, root, "documents"), read(spark, root, "labels"))
