"""Clean a document table for language-model training, stage by stage.

Each stage takes the session, the documents that its predecessor kept and the
folder of tables, and returns documents; the last one returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from georange.llm.byte_bpe import decode_column, encode_texts, read_ranks
from georange.llm.decontamination import find_benchmark_text
from georange.llm.queries import score_quality
from georange.llm.repeated_passages import remove_passages
from georange.llm.similar_sets import group_similar
from georange.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier finds more likely bad (poor or toxic) than good."""
    scored = score_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return scored.where(F.col("quality.quality") >= 0.5).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return group_similar(docs).where("similar.is_first").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has too; documents that this leaves without words go."""
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    cut = remove_passages(docs.withColumn("had_words", has_words)).where(has_words | ~F.col("had_words"))
    return cut.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")).select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten or more words in a row of a benchmark item."""
    words = F.regexp_extract_all("text", F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"), F.lit(0))
    items = spark.read.parquet(f"{folder}/benchmark.parquet").where(F.size(words) >= 10)  # shorter ones would match as a whole
    found = find_benchmark_text(docs, items)
    return found.where("benchmark_text.n_hit = 0").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    text = F.coalesce("text", F.lit("")).cast("binary")
    ids = encode_texts(docs.select("doc_id", "lang", "source", F.xxhash64(text).alias("check"), "text"), ranks)
    same = F.xxhash64(decode_column(F.col("ids"), ranks)) == F.col("check")
    return ids.select("doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids", same.alias("decodes"))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("benchmark text", drop_benchmark_text),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, writing each one's result before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
