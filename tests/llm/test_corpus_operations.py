"""Each corpus operation against a plain-Python version, on small made-up documents with odd rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.llm.texts import ASCII_LOWER, DOCS, WHITE, corpus
from thermowire.llm import decontamination, line_dedup, mixing, near_duplicates, quality, substring_dedup

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
SPACED = re.compile("[^\x20\x09-\x0d]+")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), DOCS).repartition(5)


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    return {i: t or "" for i, t, *_ in corpus()}


def by_id(df, *columns: str) -> dict:
    rows = df.collect()
    found = {r["doc_id"]: tuple(r[c] for c in columns) for r in rows}
    assert len(found) == len(rows)
    return found


def test_cut_repeats_equals_a_search_for_every_string(docs, texts):
    seen: set[bytes] = set()
    expected = {}
    for i in sorted(texts):
        data = texts[i].encode()
        gone = [False] * len(data)
        for s in range(len(data) - 99):
            if data[s : s + 100] in seen:
                gone[s : s + 100] = [True] * 100
            seen.add(data[s : s + 100])
        spans = sum(g and not b for g, b in zip(gone, [False, *gone]))
        expected[i] = (bytes(b for b, g in zip(data, gone) if not g), sum(gone), spans)
    got = by_id(substring_dedup.cut_repeats(docs), "kept", "n_removed", "n_spans")
    assert {i: (bytes(k), r, s) for i, (k, r, s) in got.items()} == expected


def test_repeated_rows_do_not_remove_each_other(spark):
    row = corpus()[20]
    twice = substring_dedup.cut_repeats(spark.createDataFrame([row, row], DOCS)).collect()
    assert [bytes(r["kept"]).decode() for r in twice] == [row[1]] * 2


@pytest.mark.parametrize("length", [100, 127, 128])
def test_texts_without_an_id_of_their_own_are_cut_each_for_itself(spark, length):
    passage = "".join(chr(97 + k * k * k % 26) + str(k) for k in range(90))
    other = "".join(chr(97 + (k * k + 3 * k) % 26) + str(k * 7) for k in range(90))
    rows = [(1, passage), (None, passage + " and more"), (None, other), (1, other[:length] + "!"), (2, None)]
    got = substring_dedup.cut_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(2), length)
    kept = sorted(bytes(r["kept"]).decode() for r in got.collect())
    # The two texts that share a passage of their own keep it once between them.
    assert passage in kept and " and more" in kept and "" in kept
    assert sum(map(len, kept)) == len(passage) + len(" and more") + len(other) + 1


def test_documents_that_lose_nearly_all_lines_go(spark):
    shared, own = "\n".join(f"A shared line with number {k}" for k in range(30)), " ".join(f"word{k}" for k in range(50))
    rows = [(1, shared, 0), (2, shared + "\nscraps of text", 0), (3, shared + "\n" + own, 0), (4, "few words", 0), (5, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    left = {r["doc_id"]: (r["text"], r["n_chars"]) for r in line_dedup.drop_repeated_lines(spark, docs, "").collect()}
    assert {k: text for k, (text, _) in left.items()} == {1: shared, 3: own, 4: "few words", 5: ""}
    assert left[3][1] == len(own)


def test_dedup_lines_keeps_first_holders_only(docs, texts):
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in text.split("\n"):
            holders[line.strip(WHITE).translate(ASCII_LOWER)].add(i)

    def stays(i: int, line: str) -> bool:
        key = line.strip(WHITE).translate(ASCII_LOWER)
        return len(key) < 10 or min(holders[key]) == i

    expected = {}
    for i, text in texts.items():
        kept = [line for line in text.split("\n") if stays(i, line)]
        n = text.count("\n") + 1
        expected[i] = ("\n".join(kept), n, n - len(kept))
    out = line_dedup.dedup_lines(docs)
    assert by_id(out, "text", "n_lines", "n_dropped") == expected
    assert out.columns == [*docs.columns, "n_lines", "n_dropped"]


def test_find_passages_equals_a_search_for_every_window(spark, docs, texts):
    items = [(1, texts[21]), (10, "No such words here"), (2, "x1"), (3, None), (4, ""), (1, texts[21]), (None, texts[27]), (5, "ΣΑΣ1 a")]
    windows = defaultdict(set)
    for i, text in items:
        words = WORD.findall((text or "").translate(ASCII_LOWER))
        for s in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[s : s + 10])].add(i)
    expected = {}
    for i, text in texts.items():
        words = WORD.findall(text.translate(ASCII_LOWER))
        hit, found = set(), set()
        for size in {len(w) for w in windows}:
            for s in range(len(words) - size + 1):
                if tuple(words[s : s + size]) in windows:
                    hit |= set(range(s, s + size))
                    found |= windows[tuple(words[s : s + size])]
        expected[i] = (len(words), len(hit), sorted(str(f) for f in found if f is not None))
    got = by_id(decontamination.find_passages(docs, spark.createDataFrame(items, "item_id long, text string")), "n_words", "n_hit", "items")
    assert got == expected
    assert any(n for _, n, _ in got.values())


def test_passages_are_found_in_repeated_rows_and_without_ids(spark):
    passage = " ".join(f"p{j}" for j in range(12))
    rows = [(1, passage), (1, passage), (2, "clean words"), (2, "a " + passage), *[(None, f"x{k} " * (k % 2) + passage) for k in range(4)], (None, "clean")]
    found = decontamination.find_passages(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(1, passage)], "item_id long, text string"))
    assert Counter((r["doc_id"], r["text"], r["n_hit"]) for r in found.collect()) == Counter((i, t, 12 if passage in t else 0) for i, t in rows)


def test_words_near_each_other(spark):
    docs = spark.createDataFrame([(1, "red a b blue c d e f red"), (2, "blue red"), (3, "red")], "doc_id long, text string")
    pairs = spark.createDataFrame([("red", "blue")], "first string, second string")
    found = decontamination.near_each_other(docs, pairs, 3).collect()
    assert sorted((r["doc"], r["first_position"], r["second_position"]) for r in found) == [(1, 0, 3), (2, 1, 0)]


def shingles(text: str) -> frozenset:
    words = SPACED.findall(text.translate(ASCII_LOWER))
    return frozenset(zip(*[words[k:] for k in range(5)])) if len(words) >= 5 else frozenset([tuple(words)] if words else [])


def test_near_duplicate_classes_equal_a_comparison_of_all_pairs(docs, texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = by_id(near_duplicates.group_near_duplicates(docs), "class_id", "n_links")
    assert {i: c for i, (c, _) in got.items()} == group
    assert all((n > 0) == (Counter(group.values())[group[i]] > 1) for i, (_, n) in got.items())


@pytest.mark.parametrize("block", [500, 7])
def test_links_equal_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "CLASS_BLOCK", block)
    texts = {k: " ".join(f"w{j}" for j in range(k * 4, k * 4 + 100)) for k in range(20)}
    texts |= {50 + k: " ".join(f"v{j}" for j in range(k, k + 100)) for k in range(3)}
    texts |= {90: texts[3], 91: texts[3], 92: "alone " * 9}
    sets = {i: shingles(t) for i, t in texts.items()}
    expected = {}
    for i, own in sets.items():
        alike = {s for s in sets.values() if s != own and len(s & own) >= 0.8 * len(s | own)}
        expected[i] = (len(alike) + sum(s == own for s in sets.values()) - 1,)
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert by_id(found, "n_links") == expected


def test_large_groups_without_a_common_hub_are_connected(spark):
    """A chain of texts, each close to the next only."""
    chain = [(k, " ".join(f"w{j}" for j in range(k * 4, k * 4 + 100))) for k in range(60)]
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(chain, "doc_id long, text string"))
    assert {r["class_id"] for r in found.collect()} == {0}


def test_quality_figures(docs, texts):
    expected = {}
    for i, text in texts.items():
        words = SPACED.findall(text)
        threes = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) if threes[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if SPACED.search(line)]
        expected[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
                       len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    got = by_id(quality.judge_quality(docs), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert got == expected


def test_boilerplate_depletes_documents_but_copies_do_not(spark):
    menu = "\n".join(f"Menu entry {k} of this site with its links" for k in range(6))
    own = [" ".join(f"w{k}x{j}" for j in range(60)) for k in range(60)]
    rows = [(k, f"{menu}\n{own[k]}") for k in range(50)] + [(90, menu + "\nshort tail here")] + [(100 + k, own[55]) for k in range(60)]
    kept = by_id(quality.judge_quality(spark.createDataFrame([(i, t, "h") for i, t in rows], "doc_id long, text string, source string")), "kept")
    assert kept == {i: (i != 90,) for i, _ in rows}


def test_boilerplate_lines_are_removed_and_what_is_left_must_suffice(spark):
    """Some pages hold 60 words, of which 16 are a template's: too few are left."""
    own = [" ".join(f"w{k}x{j}" for j in range(44 if k < 5 else 70)) for k in range(50)]
    line = "One line of eight words on each page"
    rows = [(k, f"{line.upper()}\n\n{own[k]}\n  {line} \n", "h", "clash") for k in range(50)] + [(90, None, None, "x"), (91, "\n", "h", "x")]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, source string, cut string")
    judged = quality.judge_quality(docs)
    assert {r["doc_id"] for r in judged.where("kept").collect()} == set(range(5, 50))
    left = quality.remove_boilerplate(docs, judged)
    assert left.count() == len(rows) + 1
    assert {r["doc_id"]: r["text"] for r in left.collect()} == {k: f"\n{own[k]}\n" for k in range(50)} | {90: None, 91: "\n"}


def test_pages_that_are_mostly_template_are_depleted_but_near_copies_are_not(spark):
    template = "\n".join(" ".join(f"t{k}x{j}" for j in range(20)) for k in range(10))
    article = [" ".join(f"a{k}x{j}" for j in range(20)) for k in range(10)]
    rows = [(k, template + "\n" + " ".join(f"own{k}x{j}" for j in range(30)), "pages") for k in range(100)]
    for k in range(40):
        edited = [line.replace(f"x{k % 20} ", f"x{k}edited ") if i == k % 10 else line for i, line in enumerate(article)]
        rows.append((200 + k, "\n".join(edited), "copies"))
    kept = by_id(quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, source string")), "kept")
    assert kept == {i: (i >= 200,) for i, *_ in rows}


def test_mix_meets_targets_and_repeats(docs):
    got = mixing.mix_sources(docs).collect()
    assert sorted(got) == sorted(mixing.mix_sources(docs.repartition(2)).collect())
    assert len(got) == docs.count()
    largest, sums = defaultdict(int), defaultdict(lambda: [0, 0.0, 0])
    for r in got:
        assert r["taken"] == r["copies"] * r["size"] <= 3 * r["size"]
        key = (r["source_size"], r["target"])
        sums[key] = [sums[key][0] + r["taken"], r["target"], r["source_size"]]
        largest[key] = max(largest[key], r["size"])
    assert sum(t for _, t, _ in sums.values()) == pytest.approx(sum(s for *_, s in sums.values()))
    assert all(abs(taken - target) <= largest[key] for key, (taken, target, _) in sums.items())


def test_targets_share_by_weight_up_to_three_times_the_size(spark):
    sizes = spark.createDataFrame([("1a", 10), ("1b", 1000), ("1c", 1000), ("2", 30)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert got == pytest.approx({"1a": 30.0, "2": 90.0, "1b": (2040 - 120) * 2 / 3, "1c": (2040 - 120) / 3})


@pytest.mark.parametrize("operation", [
    substring_dedup.cut_repeats, line_dedup.dedup_lines, near_duplicates.group_near_duplicates, quality.judge_quality, mixing.mix_sources,
    lambda d: decontamination.find_passages(d, d.select(d["doc_id"].alias("item_id"), "text"))])
def test_empty_tables_and_missing_ids(spark, operation):
    assert operation(spark.createDataFrame([], DOCS)).count() == 0
    assert operation(spark.createDataFrame([(None, None, None, None, None, None), (None, "a b c d e f", None, None, 1, "x")], DOCS)).count() >= 1



def test_filters_judge_documents_without_an_id_by_their_text(spark):
    own = [" ".join(f"w{k}x{j}" for j in range(60)) for k in range(4)]
    rows = [(1, own[0]), (None, own[0] + " more"), (None, own[1]), (None, own[2]), (2, "short"), (2, own[3]), (None, None)]
    docs = spark.createDataFrame([(i, t, None) for i, t in rows], "doc_id long, text string, source string")
    good = quality.drop_poor_documents(spark, docs, "")
    assert Counter((r["doc_id"], r["text"]) for r in good.collect()) == Counter(r for r in rows if r[1] and len(r[1]) > 5)
    single = near_duplicates.drop_near_duplicates(spark, good, "")
    assert Counter((r["doc_id"], r["text"]) for r in single.collect()) == Counter([(1, own[0]), (None, own[1]), (None, own[2]), (2, own[3])])


def test_one_row_of_each_class_stays_when_rows_repeat(spark):
    own = [" ".join(f"w{k}x{j}" for j in range(60)) for k in range(5)]
    rows = [(1, own[0]), (1, own[0]), (1, own[1]), (None, own[2]), (None, own[2]), (None, own[2] + " more"), (None, own[0]), (7, own[3] + " more"), (5, own[3])]
    single = near_duplicates.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    got = Counter((r["doc_id"], r["text"].removesuffix(" more")) for r in single.collect())
    assert got == Counter([(1, own[0]), (1, own[1]), (None, own[2]), (5, own[3])])
