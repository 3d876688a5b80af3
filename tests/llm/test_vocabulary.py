"""Collocations, token records and spelling variants against plain versions, on invented texts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from georange.llm import collocations, spelling, token_records
from georange.session import scratch_path


def _lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def _plain_collocations(rows, least, top):
    counts, sizes = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", _lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts.update((lang, tuple(words[i : i + n])) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    frequent = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    found = {}
    for (lang, p), a in frequent.items():
        if len(p) == 2 and any(len(q) == 3 and p in (q[:2], q[1:]) and 100 * b >= 50 * a for (other, q), b in frequent.items() if other == lang):
            continue
        score, cut = min((1_000_000 * a * a // (counts[lang, p[:k]] * counts[lang, p[k:]]), k) for k in range(1, len(p)))
        found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), counts[lang, p[:cut]], counts[lang, p[cut:]]))
    return sorted(
        (lang, rank, p.decode(), -a, left, right, sizes[lang], -score)
        for lang, best in found.items() for rank, (score, a, p, left, right) in enumerate(sorted(best)[:top], 1)
    )


def test_collocations_equal_brute_force(spark):
    rnd = random.Random(8)
    words = ["a", "B", "é", "new", "york", "city", "New York", "san", "jose,", "x.", "\ty", "z\n"]
    rows = [(rnd.choice(["en", "fr", "", None]), " ".join(rnd.choices(words, k=rnd.randint(0, 60)))) for _ in range(300)]
    rows += [("en", None), ("de", ""), ("en", "long " * 5000), (None, "a"), ("und", "new york")] + [("fr", "same text here")] * 40
    docs = spark.createDataFrame([(*r, 1, "n") for r in rows], "lang string, text string, count int, phrase string")
    for top in (2000, 3):
        found = collocations.find_collocations(docs, top=top)
        assert sorted(tuple(r) for r in found.collect()) == _plain_collocations(rows, 10, top)
    assert collocations.find_collocations(docs.where("false")).count() == 0


def test_a_crowded_filter_loses_nothing(spark):
    rnd = random.Random(9)
    rows = [("en", " ".join(rnd.choices("abcdefghijklmnop", k=50))) for _ in range(100)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    found = collocations.find_collocations(docs, filter_bytes=8)
    assert sorted(tuple(r) for r in found.collect()) == _plain_collocations(rows, 10, 2000)


def test_summary_keeps_every_frequent_key():
    rnd = np.random.default_rng(1)
    summary, exact = collocations.Summary(least=10, always_kept=64), Counter()
    for _ in range(200):
        keys = np.concatenate([rnd.integers(0, 1 << 60, 300), rnd.integers(0, 90, 20)]).astype(np.uint64)
        exact.update(keys.tolist())
        summary.add(*np.unique(keys, return_counts=True))
    left = set(summary.frequent().tolist())
    assert {k for k, n in exact.items() if n >= 10} <= left
    assert 0 < summary.error < 10 and len(summary.keys) < len(exact) / 2


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def _texts():
    rnd = random.Random(10)
    parts = ["the", "Cat", "'s", "...", "é", "é", "ΑΣ", "ΑΣ.", "1,000", "!", " ", "  ", "\n", " ", "　", "中文", "<|endoftext|>", "x.y", "\t"]
    return ["".join(rnd.choices(parts, k=rnd.randint(0, 80))) for _ in range(150)] + [None, "", " ", "word " * 30_000]


def test_token_records_round_trip(spark, tokenizer):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_str(tokenizer)
    plain.encode_special_tokens = True
    texts = _texts()
    rows = [(i * 7 % 154, t, "other") for i, t in enumerate(texts)] + [(None, "no key", "x"), (3, "same key", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(4)
    path = scratch_path(spark, "test-records")
    token_records.write_records(docs, path, tokenizer, end_id=2)
    index = token_records.record_index(spark, path)
    expected = sorted((-1 if k is None else k, tuple(plain.encode(t or "", add_special_tokens=False).ids) + (2,)) for k, t, _ in rows)
    found = sorted(token_records.read_records(index).collect(), key=lambda r: r.start)
    assert sorted((-1 if r.key is None else r.key, tuple(r.ids)) for r in found) == expected
    keys = [-1 if r.key is None else r.key for r in found]
    assert keys == sorted(keys)
    assert [r.start for r in found] == np.cumsum([0, *[len(r.ids) for r in found]])[:-1].tolist()
    packed = token_records.read_records(index, packed=True).collect()
    assert {r.start: np.frombuffer(r.ids, "<u4").tolist() for r in packed} == {r.start: r.ids for r in found}
    mixed = token_records.read_records(index.orderBy(F.rand(1)))
    assert sorted(mixed.collect(), key=lambda r: r.start) == found
    empty = scratch_path(spark, "test-records")
    token_records.write_records(docs.where("false"), empty, tokenizer, end_id=2)
    assert token_records.read_records(token_records.record_index(spark, empty)).count() == 0


def test_damaged_records_are_noticed():
    record = token_records.frame(b"some ids")
    assert bytes(token_records.unframe(memoryview(record))) == b"some ids"
    for i in range(len(record)):
        damaged = bytearray(record)  # damaged on purpose
        damaged[i] ^= 4
        with pytest.raises(ValueError):
            token_records.unframe(memoryview(bytes(damaged)))


def test_remembered_words_keep_their_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(token_records, "_KNOWN_WORDS", 5)
    encoder, texts = token_records.WordEncoder(tokenizer), _texts()[:40]
    for t in texts:
        ids, counts = encoder.encode(pa.array([t, t]))
        assert ids.tolist() == 2 * encoder.tokenizer.encode(t, add_special_tokens=False).ids and counts[0] * 2 == len(ids)


def _one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + (len(a) >= len(b)) :] == b[k + (len(b) >= len(a)) :]


def test_variants_equal_brute_force(spark):
    rnd = random.Random(11)
    words = {"".join(rnd.choices("abé", k=rnd.randint(5, 8))): rnd.randint(3, 60) for _ in range(250)}
    for size in (40, 41, 42, 300):
        words |= {"x" * size: size, "x" * size + "y": 90}
    found = spelling.group_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert len(found) == len(words)
    near = {w: [v for v in words if _one_edit(w, v)] for w in words}
    best = {w: min(((-words[v], v) for v in near[w]), default=(0, None)) for w in words}
    form = {w: v if -n >= 2 * words[w] else None for w, (n, v) in best.items()}
    for r in found:
        root = r.word
        while form[root]:
            root = form[root]
        assert (r.n, r.n_near, r.form, r.form_n, r.root) == (words[r.word], len(near[r.word]), form[r.word], words.get(form[r.word]), root)


def test_words_are_counted_over_whole_texts(spark):
    rows = [(1, "Straße straße, CAFÉS cafÉs"), (2, "straße " * 3 + "abcd x1abcde"), (None, None), (3, ""), (4, "abcde ABCDE" + " z" * 9000)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n int")
    assert {tuple(r) for r in spelling.count_words(docs).collect()} == {("straße", 5), ("abcde", 3)}
    assert spelling.group_variants(spelling.count_words(docs.where("false"))).count() == 0
