"""Near copies, passages, vectors, shards, archives and quality scores on small invented tables."""

from __future__ import annotations

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from georange.llm import hilbert_shards, nearest, quality, repeated_passages, similar_sets, warc
from georange.session import scratch_path


def test_similar_groups_equal_brute_force(spark):
    rnd = random.Random(5)
    texts = [None, "", "a", "A", "a b", "a b c d e", "a b c d e"]
    for _ in range(25):
        base = rnd.choices("abcdefghijklmnop", k=rnd.choice([6, 9, 40, 150]))
        for _ in range(4):
            copy = list(base)
            for _ in range(rnd.randint(0, 1 + len(base) // 25)):
                copy[rnd.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    ids = list(range(len(texts)))
    rnd.shuffle(ids)
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = dict(zip(range(len(texts)), ids))
    changed = True
    links = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            least = min(group[a], group[b])
            changed |= group[a] != least or group[b] != least
            group[a] = group[b] = least
    docs = spark.createDataFrame([(i, t) for i, t in zip(ids, texts)], "doc_id long, text string")
    rows = similar_sets.group_similar(docs).collect()
    assert {r.doc_id: r.similar.component_id for r in rows} == {i: group[k] for k, i in enumerate(ids)}
    firsts = [r.similar.component_id for r in rows if r.similar.is_first]
    assert sorted(firsts) == sorted(set(group.values()))
    assert similar_sets.group_similar(docs.where("false")).count() == 0


def test_repeated_passage_is_cut_from_later_documents_only(spark):
    rnd = random.Random(6)
    draw = lambda n: [f"w{rnd.randrange(3000)}" for _ in range(n)]
    passage = draw(60)
    edited = ["edit" if i in (7, 22, 37, 52) else w for i, w in enumerate(passage)]
    docs = [draw(150) for _ in range(5)]
    docs[1][50:50], docs[2][20:20], docs[3][100:100] = passage, passage, edited
    rows = [(i, " ".join(d)) for i, d in enumerate(docs)] + [(5, None), (6, ""), (7, "a  b")]
    table = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    after = {r.doc_id: r.text for r in repeated_passages.remove_passages(table).collect()}
    assert all(after[i] == rows[i][1] for i in (0, 1, 4, 5, 6, 7))
    assert len(after[2].split()) <= 156 and len(after[3].split()) <= 156


def test_texts_that_share_nothing_stay_whole(spark):
    rows = [(0, " ".join(f"a{i}" for i in range(80))), (1, " ".join(f"b{i}" for i in range(80))), (2, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    assert sorted(map(tuple, repeated_passages.remove_passages(table).collect())) == rows


def test_every_repeated_run_is_found(spark):
    rnd = random.Random(9)
    pool = [[f"p{i}-{k}" for k in range(120)] for i in range(4)]
    docs = []
    for i in range(60):  # pieces of the same passages, cut differently: a run's seeds have several first documents
        doc = [f"own{i}-{k}" for k in range(rnd.randint(0, 20))]
        for passage in rnd.sample(pool, rnd.randint(1, 3)):
            at = rnd.randrange(100)
            doc += passage[at : at + rnd.randint(10, 90)] + [f"own{i}-{len(doc)}"]
        docs.append(doc)
    table = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "row long, text string").repartition(5, "row")
    covered = {i: set() for i in range(len(docs))}
    for p in repeated_passages.find_passages(table, "row").collect():
        assert p.source_row < p.row and p.last_word < len(docs[p.row]) and p.source_last < len(docs[p.source_row])
        covered[p.row] |= set(range(p.first_word, p.last_word + 1))
    runs, seen = 0, set()
    for i, doc in enumerate(docs):
        windows = [tuple(doc[k : k + 50]) for k in range(len(doc) - 49)]
        for k, window in enumerate(windows):
            if window in seen:
                runs += 1
                assert set(range(k + 6, k + 44)) <= covered[i]
        seen |= set(windows)
    assert runs > 100


def test_edited_passage_is_found_where_earlier_documents_have_its_runs(spark):
    rnd = random.Random(3)
    draw = lambda n: [f"w{rnd.randrange(100000)}" for _ in range(n)]
    docs, expected = [], {}
    for _ in range(20):
        passage = draw(80)
        docs += [draw(40) + passage[k : k + 19] + draw(40) for k in (0, 20, 40, 60)]
        edited = ["edit" if k in (19, 39, 59) else w for k, w in enumerate(passage)]
        docs += [draw(30) + passage + draw(50), draw(60) + edited + draw(20)]
        expected[len(docs) - 1] = len(docs) - 2
    table = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "row long, text string").repartition(3, "row")
    found = {(p.row, p.source_row): p for p in repeated_passages.find_passages(table, "row").collect()}
    assert set(found) == set(expected.items())
    assert all(p.first_word <= 66 and p.last_word >= 132 and p.similarity > 0.9 for p in found.values())


def test_passage_is_found_wherever_it_stands_in_a_document(spark):
    rnd = random.Random(4)
    draw = lambda n: [f"w{rnd.randrange(100000)}" for _ in range(n)]
    passage = draw(60)
    starts, later = [], []
    for gap in (30, 0, 0, 45, 10, 100):
        later += draw(gap)
        starts.append(len(later))
        later += passage
    table = spark.createDataFrame([(0, " ".join(draw(20) + passage + draw(20))), (1, " ".join(later))], "row long, text string")
    found = repeated_passages.find_passages(table, "row").collect()
    covered = {w for p in found for w in range(p.first_word, p.last_word + 1)}
    assert len(found) == len(starts) and all(set(range(s + 6, s + 54)) <= covered for s in starts)


def test_lightly_edited_passage_is_found_beside_a_heavily_edited_one(spark):
    rnd = random.Random(5)
    draw = lambda n: [f"w{rnd.randrange(100000)}" for _ in range(n)]
    text = draw(260)
    edited = [f"edit{k}" if k in (20, 41) or k >= 62 and k % 18 > 7 else w for k, w in enumerate(text)]
    table = spark.createDataFrame([(0, " ".join(text)), (1, " ".join(draw(30) + edited))], "row long, text string")
    (found,) = repeated_passages.find_passages(table, "row").collect()
    assert found.first_word <= 36 and found.last_word >= 85 and found.similarity >= 0.6


def test_agreeing_parts_equal_trying_all():
    rnd = random.Random(8)
    for _ in range(300):
        steps = np.array([rnd.randint(1, 12) for _ in range(rnd.randint(1, 15))])
        at, reach = np.cumsum(steps), np.array([rnd.randint(5, 9) for _ in steps])
        agree = np.append(np.minimum(reach[:-1], np.diff(at)), reach[-1])
        sizes = [0]
        for i, j in itertools.combinations_with_replacement(range(len(at)), 2):
            size = at[j] + reach[j] - at[i]
            if size >= 20 and agree[i:j].sum() + reach[j] >= 0.8 * size:
                sizes.append(size)
        parts = repeated_passages.agreeing_parts(at, reach, agree, 20, 0.8)
        assert max([0, *(at[j] + reach[j] - at[i] for i, j, _ in parts)]) == max(sizes)
        assert all(abs((agree[i:j].sum() + reach[j]) / (at[j] + reach[j] - at[i]) - share) < 1e-9 and share >= 0.8 - 1e-6 for i, j, share in parts)


def test_best_chain_equals_trying_all_predecessors():
    rnd = random.Random(7)
    for _ in range(200):
        pairs = sorted((rnd.randint(0, 30), rnd.randint(0, 30)) for _ in range(rnd.randint(1, 12)))
        at, source = np.array(pairs).T
        words = np.array(rnd.choices([5, 44], [9, 1], k=len(pairs)))
        best: list[float] = []
        for i, (a, s) in enumerate(pairs):
            before = [best[j] - 0.125 * (a - pairs[j][0] + s - pairs[j][1]) for j in range(i) if pairs[j][0] < a and pairs[j][1] < s]
            best.append(words[i] + max([0.0, *before]))
        chain = repeated_passages.best_chains(at, source, words)[0]
        own = words[chain].sum() - 0.125 * (at[chain[-1]] - at[chain[0]] + source[chain[-1]] - source[chain[0]])
        assert abs(own - max(best)) < 1e-9


def test_nearest_vectors_equal_brute_force(spark):
    rnd = np.random.default_rng(8)
    rows = [(i, rnd.integers(-50, 50, 12).astype(float).tolist()) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(30)] + [(400, None), (None, rows[1][1]), (401, [1.0])]
    vectors = spark.createDataFrame(rows, "id long, vector array<double>")
    found = nearest.largest_inner_products(vectors, vectors.where("id % 50 = 0"), k=5, block_rows=3).collect()
    whole = [(i, np.array(v)) for i, v in rows if i is not None and v is not None and len(v) == 12]
    expected = set()
    for q, v in whole:
        if q % 50 == 0:
            best = sorted((-int(v @ x), i) for i, x in whole if i != q)[:5]
            expected |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    assert set(map(tuple, found)) == expected


def test_shards_are_even_and_follow_the_curve(spark):
    cells = [(i, x, y) for i, (x, y) in enumerate(itertools.product(range(16), range(16)))]
    grid = spark.createDataFrame(cells, "id long, x int, y int").withColumn("d", hilbert_shards.hilbert_index([F.col("x"), F.col("y")], 4))
    path = [(r.x, r.y) for r in grid.orderBy("d").collect()]
    assert all(abs(a - c) + abs(b - d) == 1 for (a, b), (c, d) in zip(path, path[1:]))
    rows = spark.createDataFrame([(i, None if i % 9 == 0 else f"src{i % 5}", i % 7) for i in range(101)] + [(1, "src1", 1)] * 50, "id long, s string, n int")
    placed = hilbert_shards.assign_shards(rows, ["s", "n"], shards=4, tie=["id"]).collect()
    slots = [sorted(r.slot for r in placed if r.shard == k) for k in range(4)]
    assert sorted(map(len, slots)) == [37, 38, 38, 38] and all(s == list(range(len(s))) for s in slots)
    assert hilbert_shards.assign_shards(rows.where("false"), ["s", "n"], shards=4, tie=["id"]).count() == 0


def test_archives_give_back_every_payload(spark):
    pages = [(1, "http://a.example/x y?q#f", "same"), (2, "http://b.example", "same"), (3, None, "é\r\n\r\nWARC/1.1\r\n"), (4, "http://c.example/", None), (5, "http://c.example/", "")]
    path = scratch_path(spark, "test-archives")
    warc.write_archives(spark.createDataFrame(pages, "id long, url string, html string"), path, key="id", url="url", payload="html")
    found = {r.key: r for r in warc.read_captures(spark, path).collect()}
    assert {k: r.response.type for k, r in found.items()} == {1: "revisit", 2: "response", 3: "response", 4: "revisit", 5: "response"}
    assert found[1].response.refers_to == found[2].response.record_id and found[1].response.payload_bytes == 4
    assert bytes(found[3].response.payload).decode() == pages[2][2] and found[2].request.type == "request"


def test_quality_of_held_out_documents(spark):
    rnd = random.Random(9)
    rows = []
    for i in range(600):
        words = [f"w{rnd.randrange(400)}" for _ in range(30)]
        bad = i % 3 == 0
        if bad:
            words[rnd.randrange(30)] = "badword"
        rows.append((i, " ".join(words), "spam" if bad and i % 2 else "web", float(not bad)))
    docs = spark.createDataFrame(rows + [(900, None, None, None)], "doc_id long, text string, source string, label double")
    model = quality.co_train(docs, docs.where("doc_id < 400").select("doc_id", "label"), ["source"])
    scored = docs.select("doc_id", "label", model.score_column(F.col("text")).quality.alias("q")).collect()
    assert all(0 <= r.q <= 1 for r in scored)
    held = [r for r in scored if 400 <= r.doc_id < 900]
    assert np.mean([(r.q >= 0.5) == (r.label == 1) for r in held]) > 0.95


def test_pipeline_drops_only_what_its_stages_say(spark, workdir):
    passage, item = " ".join(f"p{i}" for i in range(60)), " ".join(f"b{i}" for i in range(12))
    texts = [passage, None, "  ", "a clean text", f"before {item} after"]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long").coalesce(1)
    kept = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, docs, workdir).collect()}
    assert set(kept) == {0, 1, 2, 3, 4} and kept[1].n_chars == 0
    spark.createDataFrame([("1", "clean"), ("2", item)], "item_id string, text string").write.parquet(f"{workdir}/benchmark.parquet")
    assert {r.doc_id for r in corpus_pipeline.drop_benchmark_text(spark, docs, workdir).collect()} == {0, 1, 2, 3}
