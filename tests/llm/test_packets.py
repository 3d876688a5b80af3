"""Packed numbers, and the memory that a task leaves behind."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from georange.llm import packets, similar_sets


def test_squeezed_numbers_come_back():
    draw = np.random.default_rng(1).integers
    for kind in (np.uint8, np.int16, np.uint32, np.int64, np.uint64):
        limits = np.iinfo(kind)
        for data in (np.zeros(0, kind), np.array([limits.min, limits.max], kind), draw(limits.min, limits.max, 500, kind, True)):
            for numbers in (data, np.sort(data)):
                back = packets.expand(packets.squeeze(numbers), kind)
                assert back.dtype == kind and np.array_equal(back, numbers)


def test_rising_row_numbers_take_few_bits():
    rows = np.cumsum(np.random.default_rng(2).integers(0, 4, 20_000)) + (5 << 40)
    assert len(packets.squeeze(rows)) < 0.4 * len(rows)


def test_free_memory_returns_to_the_system():
    resident = lambda: int(open("/proc/self/statm").read().split()[1]) * os.sysconf("SC_PAGE_SIZE") >> 20
    last = []

    def work(given):
        held = [np.ones(12_000) for _ in range(2_000)]  # about 190 MB, with an array on top that stays
        last.append(np.ones(12_000))
        yield len(held)

    before = resident()
    assert list(packets.lean(work)(iter([]))) == [2_000]
    assert resident() < before + 60


def test_finding_similar_texts_leaves_little_memory_behind(spark):
    """Workers stay for later tasks, and each would keep what its largest batch of texts took."""

    @F.arrow_udf("int")
    def left(ids: pa.Array) -> pa.Array:
        resident = lambda: int(open("/proc/self/statm").read().split()[1]) * os.sysconf("SC_PAGE_SIZE") >> 20
        before = resident()
        packets.free_memory()
        return pa.array([before - resident()] * len(ids), pa.int32())

    word = F.concat(F.lit("w"), F.pmod(F.xxhash64("id", "k"), F.lit(100_000)))
    texts = spark.range(0, 8_000, 1, 1).select("id", F.explode(F.sequence(F.lit(1), F.lit(300))).alias("k")).select("id", word.alias("w"))
    docs = texts.groupBy("id").agg(F.array_join(F.collect_list("w"), " ").alias("text")).coalesce(1)
    docs.select(similar_sets._features(F.col("text"))).write.format("noop").mode("overwrite").save()
    assert spark.range(0, 64, 1, 16).select(left("id").alias("mb")).agg(F.max("mb")).first()[0] < 20
