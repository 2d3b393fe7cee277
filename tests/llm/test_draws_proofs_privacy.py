"""The importance draw, the Merkle manifest and the search for personal data, each against a plain-Python version."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import ASCII_LOWER, DOCS, corpus
from thermowire.llm import importance, manifest, personal_data

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


# Importance resampling


def buckets_of(text: str | None) -> tuple[int, list[int]]:
    words = WORD.findall((text or "").translate(ASCII_LOWER))
    return len(words), [zlib.crc32(run.encode()) % importance.BUCKETS for run in [*words, *map(" ".join, zip(words, words[1:]))]]


def test_draw_equals_a_count_of_every_run(spark):
    rows = corpus()
    target = [(rows[20][1],), (None,), ("Cor1 cor1 fun2",), (rows[20][1],)]
    got = importance.resample(spark.createDataFrame(rows, DOCS).repartition(3), spark.createDataFrame(target, "text string"))
    assert got.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    ours, theirs = Counter(), Counter()
    for _, text, *_ in rows:
        ours.update(buckets_of(text)[1])
    for (text,) in target:
        theirs.update(buckets_of(text)[1])
    size = [c.total() + importance.BUCKETS for c in (ours, theirs)]
    expected = {}
    for i, text, *_ in rows:
        n, found = buckets_of(text)
        gains = [math.floor(1000 * math.log((theirs[b] + 1) * size[0] / ((ours[b] + 1) * size[1]))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        noise = math.floor(-1000 * math.log(-math.log((int(sha(f"7:{i}")[:8], 16) + 0.5) / 2**32)))
        expected[i] = [n, len(found), weight, weight + noise, None]
    long_enough = sorted((-row[3], i) for i, row in expected.items() if row[0] >= 20)
    for k, (_, i) in enumerate(long_enough[: len(long_enough) // 4]):
        expected[i][4] = k + 1
    assert {r[0]: list(r[1:]) for r in got.collect()} == expected


def test_runs_with_equal_hashes_keep_their_own_slots():
    words = [b"ab", b"ac", b"ab", b"abcdefghi", b"abcdefghj", b"x" * 70 + b"1", b"x" * 70 + b"2", b"ab"]
    data, lengths = b"".join(words) + b" " * 8, np.array([len(w) for w in words])
    slots, owners = importance.intern_runs(data, np.cumsum(lengths) - lengths, lengths, np.zeros(len(words), dtype=np.uint64))
    assert slots[0] == slots[2] == slots[7]
    assert len(set(slots.tolist())) == (owners >= 0).sum() == 6


def test_texts_longer_than_a_table_are_counted_whole(spark, monkeypatch):
    texts = spark.createDataFrame(corpus(), DOCS)
    whole = importance.bucket_counts(texts)
    monkeypatch.setattr(importance, "TABLE_WORDS", 7)
    assert (importance.bucket_counts(texts) == whole).all()


def test_draw_of_odd_tables(spark):
    rows = [(None, "a b " * 20), (None, "a b " * 20), (5, None), (5, "word " * 30)]
    docs = spark.createDataFrame([(i, t, 9) for i, t in rows], "doc_id long, text string, rank int")
    drawn = importance.resample(docs, docs.limit(0), percent=100).collect()
    assert sorted((r["n_words"], r["rank"] is not None) for r in drawn) == [(0, False), (30, True), (40, True), (40, True)]
    assert sorted(r["rank"] for r in drawn if r["rank"]) == [1, 2, 3]
    assert importance.resample(docs.limit(0), docs).count() == 0


# Merkle manifest


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of ``nodes``, and what stands left and right of each one's way there."""
    at, steps = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for k, place in enumerate(at):
            run = place - place % 3
            steps[k].append(("".join(nodes[run:place]), "".join(nodes[place + 1 : run + 3])))
            at[k] = place // 3
        nodes = [sha("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], steps


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 2300, None: 3, "é": 1, "b": 729, "c": 730}, {str(k): 2 for k in range(800)}])
def test_proofs_equal_those_of_whole_trees(spark, sizes):
    rows = [(source, k * 7 % 5003, sha(f"{source}{k}")) for source, n in sizes.items() for k in range(n)]
    got = manifest.prove(spark.createDataFrame(rows, "source string, size long, leaf string").repartition(7), "source", "size")
    groups = [sorted(r for r in rows if r[0] == source) for source in sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))]
    trees = [plain_tree([leaf for *_, leaf in group]) for group in groups]
    root, tops = plain_tree([subroot for subroot, _ in trees])
    expected = {
        row: (subroot, root, steps + top)
        for group, (subroot, paths), top in zip(groups, trees, tops) for row, steps in zip(group, paths)}
    assert {(r[0], r[1], r[2]): (r["subroot"], r["root"], [tuple(s) for s in r["path"]]) for r in got.collect()} == expected
    held = got.select((manifest.folded_with(F.col("leaf"), F.col("path")) == F.col("root")).alias("ok"),
                      (manifest.folded_with(F.sha2("leaf", 256), F.col("path")) == F.col("root")).alias("changed"))
    assert held.distinct().collect() == [(True, False)]


def test_leaf_digest_tells_null_empty_and_neighbours_apart(spark):
    rows = [(1, None, "é"), (1, "", "é"), (1, "é", None), (None, None, None), (11, None, "é")]
    got = spark.createDataFrame(rows, "a int, b string, c string").select(manifest.leaf_of([F.col("a"), F.col("b"), F.col("c")])).collect()
    written = ["".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row) for row in rows]
    assert [r[0] for r in got] == [sha(text) for text in written]


def test_manifest_of_odd_tables(spark):
    rows = spark.createDataFrame([(None, None, "x"), (None, None, "x"), ("s", None, "y")], "source string, doc_id long, leaf string")
    assert [r["leaf"] for r in manifest.prove(rows, "source", "doc_id").orderBy("leaf").collect()] == ["x", "x", "y"]
    assert manifest.prove(rows.limit(0), "source", "doc_id").count() == 0


# Personal data; all addresses and numbers here are made up for the test.


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    def digits(m: re.Match) -> str:
        return re.sub("[^0-9]", "", m[0])

    def luhn(number: str) -> bool:
        return sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(number[::-1])) % 10 == 0

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
    return sorted((kind, *m.span()) for kind, (rule, fits) in enumerate(rules) for m in re.finditer(rule, text) if fits(m))


def test_standard_forms_equal_the_plain_rules():
    rng = random.Random(3)
    pieces = ["a", ".", "@", "-", "1", "2", "25", "4", "4111111111111111", " ", "+", "(", "é", "\n", "0"]
    for _ in range(5000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(30)))
        assert sorted(personal_data.strict_spans(text)) == plain_spans(text)


def test_patterns_find_numbers_in_other_forms(spark):
    known = [f"Reach the office at call me on +1 (555) 010-{n} today" for n in range(1000, 1006)]
    others = ["Write or call me on 555 010 7777 soon", "The parts 555 010 9999 are in stock", "Later: 555 010 7777", None, "",
              "call home on Sunday", "Twin 1 555 010 1000"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(known + others)], "doc_id long, text string, spans string").repartition(3)
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"], s["learned"]) for s in r["spans"]]
             for r in personal_data.find_personal_data(docs).collect()}
    phone = personal_data.PHONE
    assert [found[k] for k in range(6)] == [[(phone, 31, 48, False)]] * 6
    assert [found[k] for k in range(6, 13)] == [[(phone, 20, 32, True)], [], [(phone, 7, 19, True)], [], [], [], [(phone, 5, 19, True)]]


def test_places_of_patterns_are_counted_in_blocks(spark, monkeypatch):
    texts = spark.createDataFrame([("Call me, call ME on",), ("me on call me",), (None,), ("recall me",)], "text string")
    patterns = spark.createDataFrame([("call me",), ("me on",), ("me",), ("call me on",), ("none",)], "pattern string")
    expected = {"call me": 3, "me on": 2, "me": 5, "call me on": 1}
    for size in (500_000, 2):
        monkeypatch.setattr(personal_data, "PATTERN_BLOCK", size)
        assert {r[0]: r[1] for r in personal_data.count_places(texts, patterns).collect()} == expected


def test_long_texts_take_linear_time():
    for text in ("a" * 10**6 + "1", "a@" * 10**5, "1." * 10**5, "(" * 10**6 + "@", "+1" * 10**5):
        assert personal_data._mentions(text) is not None
