"""Corpus queries over a folder of tables: each function takes the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from georange.llm.byte_bpe import decode_column, encode_texts, read_ranks
from georange.llm.collocations import find_collocations
from georange.llm.decontamination import find_benchmark_text
from georange.llm.hilbert_shards import assign_shards
from georange.llm.language_id import identify_languages, learn_words
from georange.llm.language_model import score_corpus
from georange.llm.nearest import largest_inner_products
from georange.llm.quality import co_train
from georange.llm.repeated_passages import find_passages
from georange.llm.row_numbers import number_rows
from georange.llm.similar_sets import group_similar
from georange.llm.spelling import count_words, group_variants
from georange.llm.token_records import read_records, record_index, write_records
from georange.llm.warc import read_captures, write_archives
from georange.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with a struct column quality; labels of low quality and of toxic text both count as bad."""
    label = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    model = co_train(docs, labels.select("doc_id", label.cast("double").alias("label")), ["lang", "source", "n_chars"])
    return docs.withColumn("quality", model.score_column(F.col("text")))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which words of every document occur in benchmark items, ten or more in a row."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark_text(docs, _table(spark, folder, "benchmark"))
    items = F.col("benchmark_text.items")
    return found.select(
        "doc_id",
        F.col("benchmark_text.n_words").alias("n_words"),
        F.col("benchmark_text.n_hit").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("benchmark_text.n_hit") > 0).alias("contaminated"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches among all embeddings for every hundredth one."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("double"))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    vectors = _table(spark, folder, "embeddings").where(finite).select(F.col("vec_id").alias("id"), scaled.alias("vector"))
    return largest_inner_products(vectors, vectors.where("id % 100 = 0"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of equal row counts, ordered by language, source and length."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id", "lang", "source", "n_chars", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = assign_shards(docs, ["lang", "source", "n_chars"], shards=16, tie=["doc_id", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes they decode to.

    The rank file lies in the folder that the environment variable TOKENIZER_DIR names.
    """
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    ids = encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decode_column(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back and report each capture's response record."""
    path = scratch_path(spark, "archives")
    write_archives(_table(spark, folder, "pages"), path, key="page_id", url="url", payload="html")
    captures = read_captures(spark, path, payloads=False)
    refers = F.regexp_extract("response.refers_to", r"^urn:capture:(\d*):", 1)
    return captures.select(
        F.col("key").alias("page_id"),
        F.col("response.payload_bytes").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        F.when(refers != "", refers).cast("long").alias("refers_to"),
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a language model of nine tenths of the corpus.

    The other tenth, chosen by a checksum of the id (a null id counts as an empty
    one), is held out to judge the model against add-0.1 unigram counts.
    """
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0
    docs = _table(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out"))
    scored, model = score_corpus(docs, ~F.col("held_out"), scratch_path(spark, "language-model"))
    found = [F.col(f"likelihood.{c}") for c in ("n_tokens", "n_known", "base_score", "score")]
    return scored.select("doc_id", "held_out", *found[:2], F.lit(model.tokens).cast("long").alias("train_tokens"), *found[2:])


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    grouped = group_similar(_table(spark, folder, "documents").select("doc_id", "text"))
    return grouped.select("doc_id", "similar.n_shingles", "similar.component_id")


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of 50 words or more that a document shares with an earlier one."""
    docs = number_rows(_table(spark, folder, "documents").select("doc_id", "text"), "row")
    ids = docs.select("row", "doc_id")
    found = find_passages(docs, "row").join(ids, "row")
    sources = ids.select(F.col("row").alias("source_row"), F.col("doc_id").alias("source_doc_id"))
    return found.join(sources, "source_row").select(
        "doc_id", "source_doc_id", "first_word", "last_word", "source_first", "source_last", "similarity"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is good, by its content, its metadata and both, and whether to keep it."""
    scored = score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return scored.select("doc_id", "quality.content", "quality.metadata", "quality.quality", (F.col("quality.quality") >= 0.5).alias("keep"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every page by its text, markup, address and host."""
    found = identify_languages(_table(spark, folder, "pages"), learn_words(_table(spark, folder, "documents")))
    return found.select("page_id", "language.lang", "language.chance", "language.text_lang", "language.declared")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of two or three words in each language whose words belong together most."""
    found = find_collocations(_table(spark, folder, "documents").select("text", "lang"))
    return found.select(
        F.col("group").alias("lang"), "rank", "phrase", F.col("count").alias("a"), F.col("left").alias("l"), F.col("right").alias("r"),
        F.col("words").alias("n"), "score",
    )


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as records of token ids in order of doc_id, read them back and tell where each lies.

    The tokenizer file lies in the folder that the environment variable TOKENIZER_DIR names.
    """
    path = scratch_path(spark, "token-records")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        write_records(_table(spark, folder, "documents"), path, f.read(), end_id=2)
    records = read_records(record_index(spark, path), packed=True)
    return records.select(F.col("key").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The vocabulary of all documents, one word in 97 misspelt on purpose, with each word's neighbours, form and root."""
    words = count_words(_table(spark, folder, "documents"), misspell=97)
    return group_variants(words).select("word", "form", "root", "n", "n_near", "form_n")
