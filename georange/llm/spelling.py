"""Spelling variants: words one edit apart, and the form that each is probably a variant of.

The vocabulary is a trie held as a table of edges.  States of (word, what is
left of it, node, edits) walk down the trie, one join with the edges of a level
at a time; states that reach a word's end after one edit are neighbours.

An edit near the root would let every word try every branch there.  One edit
leaves half of a word intact, however: either its first half or its last.  So
words enter the trie at the node of their intact half, once forwards and once
backwards, and edits happen only below it.  The first levels are a few letters
deep and each later one twice as deep, so even words of a million letters take few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_END = "$"


def _level_depths(letters: int) -> list[int]:
    """How many letters each level of the trie takes, for at least ``letters`` below the entry nodes."""
    depths = [3, 4]
    while sum(depths) < letters:
        depths.append(2 * depths[-1])
    return depths


def _enter(words: DataFrame, ways: list[tuple[int, int]]) -> DataFrame:
    """Each word forwards and backwards at a node of the trie, with the rest of it as ``text``.

    A way is (shift, more): the node lies at half of the word's length plus
    ``shift``, and leads to words that have ``more`` letters more than this one.
    """
    entries = [F.struct(F.lit(back).alias("back"), F.lit(shift).alias("shift"), F.lit(more).alias("more")) for back in (False, True) for shift, more in ways]
    entered = words.select("word", F.explode(F.array(*entries)).alias("way")).select(
        "word", "way.more", "way.back",
        F.when(F.col("way.back"), F.reverse("word")).otherwise(F.col("word")).alias("text"),
        F.floor((F.length("word") + F.col("way.shift")) / 2).cast("int").alias("half"),
    )
    node = F.xxhash64("back", "half", F.length("word") + F.col("more"), F.substring("text", F.lit(1), F.col("half")))
    return entered.select("word", "more", node.alias("node"), F.concat(_after(F.col("text"), F.col("half")), F.lit(_END)).alias("text"))


def _after(text: Column, letters: Column) -> Column:
    return F.substring(text, letters + 1, F.greatest(F.length(text) - letters, F.lit(0)))


def neighbours(words: DataFrame) -> DataFrame:
    """All ordered pairs ``word``, ``near`` of words that differ by one inserted, deleted or replaced letter.

    ``words`` has a column word of different, non-null texts without ``$``.
    """
    longest = words.agg(F.max(F.length("word"))).first()[0] or 0
    trie = _enter(words, [(-1, 0), (1, 0)])  # where words of one letter more or less, or as many, have their half
    own = _enter(words, [(0, -1), (0, 0), (0, 1)])
    edited, found = None, []
    for depth in _level_depths(longest // 2 + 3):
        label = F.substring("text", 1, depth)
        child, left, ends = F.xxhash64("node", label), _after(F.col("text"), F.lit(depth)), F.endswith(label, F.lit(_END))
        edges = trie.select("node", child.alias("child"), label.alias("label"), F.when(ends, F.col("word")).alias("near")).distinct()
        # A word without an edit is on its own path; here it may leave it for an edge with as many more letters as its goal has.
        taken = F.length("label") - F.col("more")
        one_edit = F.levenshtein("label", F.substring("text", F.lit(1), taken), 1) == 1
        walked = own.join(edges, "node").where((F.col("label") != label) & one_edit).select("word", "child", _after(F.col("text"), taken).alias("text"), "near")
        if edited is not None:  # after an edit, only the edge that agrees is left
            on = edited.select("word", child.alias("child"), left.alias("text"))
            walked = walked.unionByName(on.join(edges.select("child", "near"), "child"))
        walked = walked.where((F.col("text") == "") == F.col("near").isNotNull()).checkpoint()
        found.append(walked.where("near is not null").select("word", "near"))
        edited = walked.where("near is null").select("word", F.col("child").alias("node"), "text")
        trie = trie.where(~ends).select("word", child.alias("node"), left.alias("text"))
        own = own.where(~ends).select("word", child.alias("node"), left.alias("text"), "more")
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)
    # Nodes are hashes: the last test makes sure that no two of them were taken for one.
    return pairs.distinct().where(F.levenshtein("word", "near", 1) == 1)


def count_words(docs: DataFrame, key: str = "doc_id", text: str = "text", least_letters: int = 5, least_count: int = 3, misspell: int | None = None) -> DataFrame:
    """Words and their numbers ``n``: runs of Latin letters (A-Z, a-z, U+00C0 to U+00FF), with A-Z lower-cased.

    With ``misspell``, about one of so many pairs of a document and a word loses
    a letter everywhere in the document, always the same one: known errors to
    judge the grouping by.  Null texts have no words; a null key counts as empty.
    """
    texts = docs.select(
        F.concat(F.coalesce(F.col(f"`{key}`").cast("string"), F.lit("")), F.lit(":")).alias("key"),
        F.translate(F.col(f"`{text}`"), _UPPER, _UPPER.lower()).alias("text"),
    )
    runs = F.regexp_extract_all("text", F.lit(rf"[a-z\x{{C0}}-\x{{FF}}]{{{least_letters},}}"), F.lit(0))
    words = texts.select("key", F.explode(runs).alias("word"))
    if misspell:
        words = words.withColumn("hash", F.crc32(F.concat("key", "word").cast("binary")))
        at = (F.col("hash") % F.length("word")).cast("int")
        short = F.concat(F.substring("word", F.lit(1), at), _after(F.col("word"), at + 1))
        words = words.select(F.when(F.col("hash") % misspell == 0, short).otherwise(F.col("word")).alias("word"))
    counted = words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") >= least_count)


def group_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """Each of ``words`` (word, n) with its form: the most frequent neighbour, if that is ``times`` as frequent or more.

    Adds n_near (how many neighbours), form and form_n (null without a form), and
    root: where a word's form, the form's form and so on lead, or the word itself.
    Of equally frequent neighbours, the first in code-point order counts.
    """
    words = words.checkpoint()
    near = neighbours(words.select("word")).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    is_form = -F.col("best.n") >= F.col("n") * times
    formed = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.n")).alias("form_n"),
    ).checkpoint()
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each turn doubles how far a word has followed its forms, which get ever more frequent
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return formed.join(roots.drop("moved"), "word", "left").withColumn("root", F.coalesce("root", "word"))
