"""The corpus jobs from table folder to result, against plain-Python versions of their columns, on made-up tables."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

import corpus_pipeline
from tests.llm.texts import ASCII_LOWER, WHITE, corpus
from thermowire.llm import decontamination, line_dedup, mixing, near_duplicates, page_text, quality, substring_dedup, toxicity

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def digest(text: str | bytes) -> str:
    return sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    return {i: t or "" for i, t, *_ in corpus()}


@pytest.fixture(scope="module")
def items(texts) -> dict[int, str | None]:
    """Passages that stand in documents, in other case and punctuation, and some that do not."""
    long = [t for t in texts.values() if len(t) > 400]
    shouted = "".join(c.upper() if c.isascii() else c for c in ", ".join(WORD.findall(long[5])[3:20]))
    return {2: shouted, 10: " ".join(WORD.findall(long[5])[8:40]), 11: "one", 12: None, 13: "", 14: "no such words"}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory, texts, items) -> str:
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", source, len(t) if t else None) for i, t, source, *_ in corpus()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(items.items()), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, None, int("Ara1 " in t)) for i, t in texts.items()], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    pages = [(1, "http://a.org/fr/", "<body><nav><a href='/'>Home</a></nav><article><p>A  story, told &amp; read. It is long enough.</p></article></body>"), (2, None, None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder


def rows_of(df, key: str = "doc_id") -> dict[int, dict]:
    rows = [r.asDict() for r in df.collect()]
    assert len({r[key] for r in rows}) == len(rows)
    return {r[key]: r for r in rows}


def test_page_texts(spark, tables):
    got = rows_of(page_text.page_texts(spark, tables), "page_id")
    story = "A story, told & read. It is long enough."
    assert {k: (r["url"], r["text"], r["n_chars"]) for k, r in got.items()} == {1: ("http://a.org/fr/", story, len(story)), 2: (None, "", 0)}


def passages(texts, items) -> dict[int, tuple]:
    windows = defaultdict(set)
    for item, text in items.items():
        words = tuple(WORD.findall((text or "").translate(ASCII_LOWER)))
        for k in range(max(1, len(words) - 9) if words else 0):
            windows[words[k : k + 10]].add(item)
    found = {}
    for doc, text in texts.items():
        words, hit, held = tuple(WORD.findall(text.translate(ASCII_LOWER))), set(), set()
        for window, owners in windows.items():
            for k in range(len(words) - len(window) + 1):
                if words[k : k + len(window)] == window:
                    hit.update(range(k, k + len(window)))
                    held |= owners
        found[doc] = (len(words), len(hit), len(held), digest(",".join(sorted(map(str, held)))), bool(hit))
    return found


def test_benchmark_passages(spark, tables, texts, items):
    got = rows_of(decontamination.benchmark_passages(spark, tables))
    expected = passages(texts, items)
    assert {i: (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"]) for i, r in got.items()} == expected
    assert max(e[2] for e in expected.values()) > 1
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    clean = decontamination.drop_contaminated(spark, docs, tables)
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in clean.collect()} == {i for i, e in expected.items() if not e[-1]}


def test_repeated_substrings(spark, tables, texts):
    seen, expected = set(), {}
    for i in sorted(texts):
        data = texts[i].encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        expected[i] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), digest(bytes(b for b, g in zip(data, gone) if not g)))
    got = rows_of(substring_dedup.repeated_substrings(spark, tables))
    assert {i: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for i, r in got.items()} == expected


def test_repeated_lines(spark, tables, texts):
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in text.split("\n"):
            holders[line.strip(WHITE).translate(ASCII_LOWER)].add(i)
    kept = {i: [x for x in text.split("\n") if len(key := x.strip(WHITE).translate(ASCII_LOWER)) < 10 or min(holders[key]) == i] for i, text in texts.items()}
    got = rows_of(line_dedup.repeated_lines(spark, tables))
    assert {i: (r["n_lines"], r["n_dropped"], r["kept_sha256"]) for i, r in got.items()} == {
        i: (t.count("\n") + 1, t.count("\n") + 1 - len(kept[i]), digest("\n".join(kept[i]))) for i, t in texts.items()}
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    left = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(spark, docs, tables).collect()}
    assert {i: t or "" for i, t in left.items()} == {
        i: "\n".join(lines) for i, lines in kept.items() if lines == texts[i].split("\n") or len("\n".join(lines).split()) >= 50}


def test_toxicity_scores_hold_out_a_fifth(spark, tables, texts):
    got = rows_of(toxicity.toxicity_scores(spark, tables))
    assert {i: r["held_out"] for i, r in got.items()} == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in texts}
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in got.values())


def test_source_mix(spark, tables, texts):
    """Sizes and targets by hand: weights 5, 2, 1 and 5 for the sources a, b, é and none."""
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0d]+", t)) for i, t in texts.items()}
    source = {i: s for i, _, s, *_ in corpus()}
    totals = Counter()
    for i, size in sizes.items():
        totals[source[i]] += size
    weights, targets, open_ = {"a": 5, "b": 2, "é": 1, None: 5}, {}, set(totals)
    while open_:
        rest = sum(totals.values()) - sum(targets.values())
        share = {s: rest * weights[s] / sum(weights[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > 3 * totals[s]}
        targets |= {s: 3 * totals[s] for s in full} or share
        open_ = open_ - full if full else set()
    got = rows_of(mixing.source_mix(spark, tables))
    assert {i: (r["size"], r["source_size"]) for i, r in got.items()} == {i: (sizes[i], totals[source[i]]) for i in texts}
    assert {i: r["target"] for i, r in got.items()} == pytest.approx({i: targets[source[i]] for i in texts})
    for s, target in targets.items():
        own = [i for i in texts if source[i] == s]
        assert abs(sum(got[i]["taken"] for i in own) - target) <= max(sizes[i] for i in own)
    drawn = Counter(r["doc_id"] for r in mixing.draw_mix(spark, spark.read.parquet(f"{tables}/documents.parquet"), tables).collect())
    assert {i: n * sizes[i] for i, n in drawn.items()} == {i: r["taken"] for i, r in got.items() if r["taken"]}


def test_document_quality(spark, tables, texts):
    got = rows_of(quality.document_quality(spark, tables))
    assert {i: r["left_sha256"] for i, r in got.items()} == {i: digest(t) for i, t in texts.items()}  # no line is frequent enough
    assert not any(r["kept"] and r["base_failed"] for r in got.values())


def test_near_duplicate_classes(spark, tables, texts):
    got = rows_of(near_duplicates.near_duplicate_classes(spark, tables))
    assert set(got) == set(texts)
    assert all(r["class_id"] == i for i, r in got.items() if not texts[i].strip())
    copies = defaultdict(set)
    for i, text in texts.items():
        if text.strip():
            copies[text].add(got[i]["class_id"])
    assert all(len(classes) == 1 for classes in copies.values())


def test_pipeline_returns_a_clean_mix(spark, tables, texts, items):
    mix = corpus_pipeline.run(spark, tables)
    assert mix.columns == ["doc_id", "text", "lang", "source", "n_chars", "copy"]
    rows = mix.collect()
    assert rows and max(Counter(r["doc_id"] for r in rows).values()) <= 3
    left = {r["doc_id"]: r["text"] for r in rows}
    assert all(len(t.split()) >= 50 for t in left.values()) and len(set(left.values())) == len(left)
    assert not any(hit for *_, hit in passages(left, items).values())
