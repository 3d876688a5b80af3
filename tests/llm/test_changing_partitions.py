"""Near copies and passages stay the same when the number of cores changes between passes over the files."""

from __future__ import annotations

import random

import pytest

from georange.llm import queries, row_numbers


@pytest.fixture()
def folder(spark, workdir):
    rnd = random.Random(12)
    draw = lambda n: " ".join(f"w{rnd.randrange(5000)}" for _ in range(n))
    passage, rows = draw(70), []
    for i in range(160):
        rows.append((i, rows[i - 40][1] if i % 4 == 1 and i >= 40 else draw(90) + (" " + passage if i % 10 == 0 else "")))
    spark.createDataFrame(rows, "doc_id long, text string").repartition(16).write.parquet(f"{workdir}/documents.parquet")
    return workdir


def _changing(spark, monkeypatch):
    """Deal the files out to 4 and 2 tasks in turn, from one pass to the next."""
    key, turn = "spark.sql.leafNodeDefaultParallelism", iter(range(10**6))
    before = type(spark.range(1)).mapInArrow

    def map_in_arrow(self, *args, **kwargs):
        spark.conf.set(key, 4 - 2 * (next(turn) % 2))
        return before(self, *args, **kwargs)

    monkeypatch.setattr(type(spark.range(1)), "mapInArrow", map_in_arrow)
    return key


def test_rows_keep_their_numbers(spark, folder):
    docs, key = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), "spark.sql.leafNodeDefaultParallelism"
    found = []
    try:
        for n in (4, 2):
            spark.conf.set(key, n)
            found.append({r.doc_id: r.row for r in row_numbers.number_rows(docs, "row").collect()})
    finally:
        spark.conf.unset(key)
    assert found[0] == found[1] and len(set(found[0].values())) == 160


def test_groups_and_passages_do_not_depend_on_partitions(spark, folder, monkeypatch):
    from georange.llm.repeated_passages import remove_passages
    from georange.llm.similar_sets import group_similar

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    results = lambda: (
        sorted(r.doc_id for r in group_similar(docs).where("similar.is_first").collect()),
        # Which of several earlier copies are named may differ, but not what is repeated.
        sorted({(r.doc_id, w) for r in queries.shared_passages(spark, folder).collect() for w in range(r.first_word, r.last_word + 1)}),
        sorted(tuple(r) for r in remove_passages(docs).collect()),
    )
    expected = results()
    groups = {r.doc_id: r.component_id for r in queries.similar_documents(spark, folder).collect()}
    assert len(expected[0]) == len(set(groups.values())) < 160
    key = _changing(spark, monkeypatch)
    try:
        for found, before in zip(results(), expected):
            assert found == before
    finally:
        spark.conf.unset(key)
