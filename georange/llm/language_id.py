"""Tell the language of web pages from all evidence at once.

By Bayes' rule, each language's chance is the product of

* the likelihood of the page's words, learnt from texts of known language;
* the likelihood of the language that the markup declares, and of the address's
  suffix, given the real one;
* a prior from the other pages of its host, smoothed towards those of its
  domain, and those towards all pages.

The last two come from grouped counts over all pages, in which each page counts
with the chances that its own text gives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from georange.llm.words import ALPHANUMERIC, slices, split_words

WORD_CELLS = 1 << 16
#: Words beyond this many add no certainty: words of one text are not independent.
WORDS_THAT_COUNT = 40
_MARKUP = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;"


@dataclass
class WordLikelihoods:
    languages: list[str]
    table: np.ndarray

    def score_column(self, text: Column) -> Column:
        """Chance of each language by the words alone; even for a text without words."""

        @F.arrow_udf("array<double>")
        def score(texts: pa.Array) -> pa.Array:
            found = []
            for a, b in slices(texts):
                words = split_words(texts.slice(a, b - a), ALPHANUMERIC)
                cell, n = (words.hashes % np.uint64(WORD_CELLS)).astype(np.int64), words.counts
                sums = np.stack([np.bincount(words.rows, row[cell], b - a) for row in self.table], 1)
                sums *= (np.minimum(n, WORDS_THAT_COUNT) / np.maximum(n, 1))[:, None]
                chance = np.exp(sums - sums.max(axis=1, keepdims=True))
                found += (chance / chance.sum(axis=1, keepdims=True)).tolist()
            return pa.array(found, pa.list_(pa.float64()))

        return score(text)


def learn_words(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", sample: int = 20_000) -> WordLikelihoods:
    """Count words per language over whole texts: all of a language with up to ``sample`` texts, else about as many, chosen by a hash of their key."""
    known = docs.select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(text).alias("text")).where("key is not null and lang is not null")
    sizes = F.broadcast(known.groupBy("lang").agg(F.count(F.lit(1)).alias("texts")))
    drawn = F.pmod(F.xxhash64("key"), F.lit(1 << 32)) / (1 << 32) < F.lit(sample) / F.col("texts")
    rows = known.join(sizes, "lang").where((F.col("texts") <= sample) | drawn).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, own = np.unique(batch.column(0).to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
            for a, b in slices(batch.column(1)):
                words = split_words(batch.column(1).slice(a, b - a), ALPHANUMERIC)
                cell = own[a:b][words.rows] * WORD_CELLS + (words.hashes % np.uint64(WORD_CELLS)).astype(np.int64)
                cell, n = np.unique(cell, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(names[cell // WORD_CELLS].tolist(), pa.string()), pa.array(cell % WORD_CELLS), pa.array(n)], ["lang", "cell", "n"])

    counts = rows.mapInArrow(count, "lang string, cell bigint, n bigint").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(counts["lang"].to_pylist())) or ["und"]
    table = np.full((len(languages), WORD_CELLS), 0.1)
    place = {name: i for i, name in enumerate(languages)}
    table[[place[x] for x in counts["lang"].to_pylist()], counts["cell"].to_numpy()] += counts["n"].to_numpy()
    return WordLikelihoods(languages, np.log(table / table.sum(axis=1, keepdims=True)))


def identify_languages(
    pages: DataFrame, words: WordLikelihoods, html: str = "html", url: str = "url", weight: float = 5.0
) -> DataFrame:
    """``pages`` without the html, with a struct column ``language`` (in place of any they have).

    It holds lang, chance, text_lang (by the words alone) and declared.
    ``weight`` is how many pages a smoothing prior counts for.  Null or empty
    pages and addresses add no evidence of their own; ties go to the first
    language by name.  Repeated pages each count.
    """
    languages, address = words.languages, F.lower(F.coalesce(F.col(f"`{url}`"), F.lit("")))
    page = F.coalesce(F.col(f"`{html}`"), F.lit(""))
    host = F.regexp_extract(address, r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    seen = pages.select(
        F.struct(*[F.col(f"`{c}`") for c in pages.columns if c != html]).alias("page"),
        host.alias("host"),
        F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("domain"),
        F.regexp_extract(host, r"\.([^.]+)$", 1).alias("suffix"),
        F.lower(F.regexp_extract(page, r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})\b", 1)).alias("declared"),
        words.score_column(F.regexp_replace(page, _MARKUP, " ")).alias("text"),
    ).checkpoint()
    each = range(len(languages))
    total = lambda name: F.array(*[F.sum(F.col("text")[i]) for i in each]).alias(name)
    smoothed = lambda own, prior: F.zip_with(own, prior, lambda n, p: n + weight * p)
    share = lambda counts: F.transform(counts, lambda n: n / F.aggregate(counts, F.lit(0.0), lambda a, b: a + b))

    overall = seen.agg(total("n")).first()[0]
    everywhere = [(x or 0) + 1 for x in overall]
    everywhere = F.array(*[F.lit(x / sum(everywhere)) for x in everywhere])
    domains = seen.groupBy("domain").agg(total("of_domain")).select("domain", share(smoothed(F.col("of_domain"), everywhere)).alias("of_domain"))
    def likelihoods(column: str) -> DataFrame:
        """Chances of each value of the column given each language; an empty one is no evidence."""
        values = seen.select(column).distinct().count()
        chances = F.array(*[(F.col("n")[i] + 0.5) / ((overall[i] or 0) + 0.5 * (values + 1)) for i in each])
        no_evidence = F.array(*[F.lit(1.0) for _ in each])
        return seen.groupBy(column).agg(total("n")).select(column, F.when(F.col(column) != "", chances).otherwise(no_evidence).alias(f"by_{column}"))

    # Written once, so that Spark can split a host with very many pages when it joins.
    hosts = seen.groupBy("host", "domain", "suffix").agg(total("of_host")).join(domains, "domain").join(likelihoods("suffix"), "suffix")
    hosts = hosts.select("host", "of_host", "of_domain", "by_suffix").checkpoint()
    declared = F.broadcast(likelihoods("declared"))  # two or three letters have few values

    # The page's own share leaves its host's count, or its text would count twice.
    others = F.zip_with("of_host", "text", lambda n, own: F.greatest(n - own, F.lit(0.0)))
    evidence = [F.transform("text", lambda p: p + 1e-9), F.col("by_declared"), F.col("by_suffix"), share(smoothed(others, F.col("of_domain")))]
    product = evidence[0]
    for other in evidence[1:]:
        product = F.zip_with(product, other, lambda a, b: a * b)
    name = lambda chances: F.element_at(F.array(*map(F.lit, languages)), F.array_position(chances, F.array_max(chances)).cast("int"))
    best = seen.join(declared, "declared").join(hosts, "host").withColumn("chances", share(product))
    return best.select(
        *[F.col(f"page.`{c}`") for c in pages.columns if c not in (html, "language")],
        F.struct(name(F.col("chances")).alias("lang"), F.array_max("chances").alias("chance"), name(F.col("text")).alias("text_lang"), "declared").alias("language"),
    )
