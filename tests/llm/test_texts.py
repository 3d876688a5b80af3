"""Word hashes, tokens, benchmark text and language models against brute force on invented texts."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from georange.llm import byte_bpe, decontamination, language_id, language_model, words
from georange.session import scratch_path


def _lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_word_hashes_tell_words_apart(monkeypatch):
    texts = ["", None, "a b", " Ab  ab\t", "b", "é a\x0bb\x85c", "x" * 300 + " y" + "x" * 300, "a"] * 2
    for piece in (64, words.PIECE_BYTES):
        monkeypatch.setattr(words, "PIECE_BYTES", piece)
        for kind, pattern in ((words.NON_SPACE, r"[^\x20\x09-\x0D]+"), (words.ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")):
            found = words.split_words(pa.array(texts), kind)
            expected = [re.findall(pattern, _lower(t)) for t in texts]
            assert found.counts.tolist() == [len(x) for x in expected]
            names = {}
            for h, w in zip(found.hashes.tolist(), [w for x in expected for w in x]):
                assert names.setdefault(w, h) == h
            assert len(set(names.values())) == len(names)


def test_chunked_encoding_equals_encoding_at_once(spark):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    rnd = random.Random(3)
    parts = ["'", "s", " ", "\n", "re", "the", "é", "1", "!", "  ", "\n\n", "中", "'ll", "\t"]
    texts = ["".join(rnd.choices(parts, k=rnd.randint(0, 200))) for _ in range(150)] + [None, "", "x" * 200, " " * 200, "'" * 99 + "sam"]
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    encoded = byte_bpe.encode_texts(docs, ranks, chunk_chars=40, overlap=16)
    rows = encoded.withColumn("back", byte_bpe.decode_column(F.col("ids"), ranks)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.ids == byte_bpe._encoder(ranks).encode_ordinary(texts[r.doc_id] or "")
        assert bytes(r.back) == (texts[r.doc_id] or "").encode() and r.row == "other"


def test_benchmark_text_equals_brute_force(spark):
    rnd = random.Random(4)
    draw = lambda n: rnd.choices("abcdefgh", k=n)
    items = [draw(rnd.choice([3, 9, 10, 14, 30])) for _ in range(12)]
    docs = [draw(40) for _ in range(20)] + [draw(9) + rnd.choice(items) + draw(9) for _ in range(20)] + [["a"] * 60]
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(90, None), (91, "!")], "item_id long, text string")
    table = spark.createDataFrame([(i, ", ".join(x).upper()) for i, x in enumerate(docs)] + [(90, None), (91, "")], "doc_id long, text string")
    for block_bytes in (1 << 20, 100):
        found = {r.doc_id: r.benchmark_text for r in decontamination.find_benchmark_text(table, benchmark, block_bytes=block_bytes).collect()}
        assert len(found) == len(docs) + 2 and found[90].n_hit == found[91].n_words == 0
        for i, doc in enumerate(docs):
            hit, names = set(), set()
            for k, item in enumerate(items):
                n = min(10, len(item))
                windows = {tuple(item[j : j + n]) for j in range(len(item) - n + 1)}
                at = [j for j in range(len(doc) - n + 1) if tuple(doc[j : j + n]) in windows]
                hit |= {w for j in at for w in range(j, j + n)}
                names |= {str(k)} if at else set()
            assert found[i].n_words == len(doc) and found[i].n_hit == len(hit) and found[i]["items"] == sorted(names)
            assert {w for s in found[i].spans for w in range(s.first, s.last + 1)} == hit


def test_language_model_equals_its_formula(spark):
    rnd = random.Random(6)
    texts = [" ".join(rnd.choices("abcdefgh", range(1, 9), k=rnd.randint(0, 12))) for _ in range(60)]
    model = language_model.train(spark.createDataFrame([(t,) for t in texts], "text string"), scratch_path(spark, "test-model"))
    pairs = Counter((v, w) for t in texts for v, w in zip(["begin", *t.split()], [*t.split(), "end"]))
    before, after = Counter(w for _, w in pairs), Counter()
    for (v, _), n in pairs.items():
        after[v] += n
    counts, kinds = Counter(pairs.values()), Counter(before.values())
    off = {k: (0, *language_model.discounts(*[c[i] for i in (1, 2, 3, 4)])) for k, c in (("pair", counts), ("word", kinds))}

    def chance(v, w):
        rest = sum(off["word"][min(n, 3)] for n in before.values()) / len(pairs)
        lower = (before[w] - off["word"][min(before[w], 3)]) / len(pairs) + rest / (len(before) + 1)
        if not after[v]:
            return lower
        rest = sum(off["pair"][min(n, 3)] for (x, _), n in pairs.items() if x == v)
        return (pairs[v, w] - off["pair"][min(pairs[v, w], 3)] + rest * lower) / after[v]

    for v in ("begin", "a", "h"):
        assert abs(sum(chance(v, w) for w in [*before, "unknown"]) - 1) < 1e-9
    for t in ("", "a b unknown a", *texts[:10]):
        expected = sum(math.log10(chance(v, w)) for v, w in zip(["begin", *t.split()], [*t.split(), "end"]))
        assert abs(model.score(pa.array([t]))[3][0] - expected) < 1e-6


def test_trigram_model_equals_its_formula(spark):
    rnd = random.Random(7)
    texts = [" ".join(rnd.choices("abcdef", range(1, 7), k=rnd.randint(0, 12))) for _ in range(80)]
    model = language_model.train(spark.createDataFrame([(t,) for t in texts], "text string"), scratch_path(spark, "test-model"), order=3)
    padded = lambda t: ["begin", "begin", *t.split(), "end"]
    triples = Counter(g for t in texts for g in zip(padded(t), padded(t)[1:], padded(t)[2:]))
    pairs = Counter()
    for (_, v, w), n in triples.items():
        pairs[v, w] += n if v == "begin" else 1
    words = Counter(w for _, w in pairs)
    off = [(0, *language_model.discounts(*[Counter(c.values())[i] for i in (1, 2, 3, 4)])) for c in (words, pairs, triples)]

    def level(counts, d, context, w, lower):
        own = {g[-1]: n for g, n in counts.items() if g[:-1] == context}
        if not own:
            return lower
        return (own.get(w, 0) - d[min(own.get(w, 0), 3)] + sum(d[min(n, 3)] for n in own.values()) * lower) / sum(own.values())

    def chance(u, v, w):
        lower = level({(x,): n for x, n in words.items()}, off[0], (), w, 1 / (len(words) + 1))
        return level(triples, off[2], (u, v), w, level(pairs, off[1], (v,), w, lower))

    for t in ("", "a b unknown a b c", *texts[:10]):
        expected = sum(math.log10(chance(*g)) for g in zip(padded(t), padded(t)[1:], padded(t)[2:]))
        assert abs(model.score(pa.array([t]))[3][0] - expected) < 1e-6


def test_a_corpus_scored_where_it_is_counted_has_the_scores_of_the_trained_model(spark):
    rnd = random.Random(9)
    texts = [" ".join(rnd.choices("abcdefghij", range(1, 11), k=rnd.randint(0, 12))) for _ in range(150)] + [None, "", "a new word a b", "x y z"]
    docs = spark.createDataFrame([(i // 2, t, i % 5 > 0 and i < 152) for i, t in enumerate(texts)], "doc_id long, text string, learn boolean")
    scored, _ = language_model.score_corpus(docs, F.col("learn"), scratch_path(spark, "test-model"))
    model = language_model.train(docs.where("learn").select("text"), scratch_path(spark, "test-model"), order=3)
    rows = scored.collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((i // 2, t) for i, t in enumerate(texts))
    for r in rows:
        expected = [x[0] for x in model.score(pa.array([r.text], pa.string()))]
        assert list(r.likelihood)[:2] == expected[:2]
        assert all(abs(a - b) < 1e-6 for a, b in zip(list(r.likelihood)[2:], expected[2:]))


def test_language_model_without_training_texts(spark):
    model = language_model.train(spark.createDataFrame([], "text string"), scratch_path(spark, "test-model"))
    assert [x.tolist() for x in model.score(pa.array(["a b", None]))] == [[3, 1], [0, 0], [0.0, 0.0], [0.0, 0.0]]


def test_page_language_uses_markup_and_host(spark):
    docs = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "le chat et le chien", "fr")] * 3, "doc_id long, text string, lang string")
    page = lambda lang, text: f'<html lang="{lang}"><style>le le le</style><p>{text}</p></html>'
    pages = [(i, f"http://a.example.fr/{i}", page("fr", "le chat et le chien")) for i in range(6)]
    pages += [(10 + i, f"http://b.example.com/{i}", page("en", "the cat and the dog")) for i in range(6)]
    pages += [(20, "http://a.example.fr/x", None), (21, None, "the dog"), (22, "http://b.example.com/x", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("language", F.lit("clash"))
    found = {r.page_id: r.language.lang for r in language_id.identify_languages(table, language_id.learn_words(docs)).collect()}
    assert found == {**{i: "fr" for i in range(6)}, **{10 + i: "en" for i in range(6)}, 20: "fr", 21: "en", 22: "en"}


def test_rare_languages_are_learnt(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "if(id = 7, 'le chat', 'the cat') as text", "if(id = 7, 'fr', 'en') as lang")
    assert language_id.learn_words(docs, sample=20).languages == ["en", "fr"]


def test_rare_address_suffixes_count_in_large_tables(spark):
    docs = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "le chat et le chien", "fr")], "doc_id long, text string, lang string")
    pages = [(1000 * k + i, f"http://h{i}.site{i}.s{k:03}/", "the cat and the dog") for k in range(600) for i in range(3)]
    pages += [(-i, f"http://h{i}.site{i}.zz/", "le chat et le chien") for i in (1, 2)] + [(-3, "http://h3.site3.zz/", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = language_id.identify_languages(table, language_id.learn_words(docs)).where("page_id = -3").first()
    assert found.language.lang == "fr"
