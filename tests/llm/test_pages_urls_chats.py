"""Page texts, url verdicts, chat repair and toxicity on small made-up inputs."""

from __future__ import annotations

import itertools
import math
import time
import tracemalloc
from collections import Counter

import pytest
from pyspark.sql import functions as F

from thermowire.llm import chat, page_text, toxicity, url_filter

PAGE = """<html><head><title>T</title><script>var a="</p>";</script></head><body>
<header><h1>My Site</h1><a href="/">home</a></header><div id="menu"><ul><li><a href="x">One</a><li><a href="y">Two</a></ul></div>
<div class="content"><h2>A heading</h2><p>First paragraph, with <b>some</b> text &amp; more
of it. It goes on.</p><p>Second &eacute;t&eacute; paragraph, long enough to read.<ul><li>item one<li>item two</ul></div>
<div class="sidebar"><p>Side text, which is long, and has marks. Really.</p></div><div id=comments><p>I disagree, strongly. Bad.</p></div>
<div class="cookie-notice">We use cookies, ok?</div><form>Subscribe <input></form><footer>(c) 2020</footer></body></html>"""


def test_main_text_keeps_the_article_only():
    assert page_text.main_text(PAGE) == (
        "A heading\nFirst paragraph, with some text & more of it. It goes on.\nSecond été paragraph, long enough to read.\nitem one\nitem two")


def test_linked_titles_and_sources_of_an_article_stay():
    page = """<body><ul><li><a href="/">Home</a></li></ul><article><h1><a href="/a">A linked title</a></h1>
    <p>The story begins here, with enough words to read. It goes on, and ends.</p>
    <ul><li><a href="/s1">First source</a></li><li><a href="/s2">Second source</a></li></ul></article></body>"""
    assert page_text.main_text(page) == (
        "A linked title\nThe story begins here, with enough words to read. It goes on, and ends.\nFirst source\nSecond source")


@pytest.mark.parametrize("names", ["site no-sidebar", "content has-sidebar", "with-comments", "layout-nav-top"])
def test_names_of_layouts_are_no_furniture(names):
    page = f'<body><div class="{names}"><p>Site name</p><article><h1>Title</h1><p>The story, as told. It is long enough.</p></article></div></body>'
    assert page_text.main_text(page) == "Title\nThe story, as told. It is long enough."


def test_short_blocks_of_an_article_in_a_div_stay():
    page = """<body><div class="box"><ul><li><a href="/">Home page</a></li></ul></div><div class="text"><h2>Shopping</h2>
    <p>This is what we bought, and why. It took a whole day, in the rain.</p><ul><li>Eggs<li>Milk</ul><table><tr><td>Sum<td>12</table>
    <pre>x = 1</pre>Bare words<p>That was all, and it was enough. We went home, tired.</p><div class="sidebar-left">Side</div></div></body>"""
    assert page_text.main_text(page).split("\n") == [
        "Shopping", "This is what we bought, and why. It took a whole day, in the rain.", "Eggs", "Milk", "Sum", "12", "x = 1", "Bare words",
        "That was all, and it was enough. We went home, tired."]


@pytest.mark.parametrize("piece", ["<div>", "<a ", '<a "', "<td><b></i>", "<p><i>x", "<!", "<x-1></x-2>", "<ul><li>x"])
def test_broken_pages_take_time_and_memory_in_proportion(piece):
    tracemalloc.start()
    begin = time.monotonic()
    page_text.main_text(piece * (300_000 // len(piece)))
    assert time.monotonic() - begin < 60
    assert tracemalloc.get_traced_memory()[1] < 100_000_000
    tracemalloc.stop()


def test_page_text_of_odd_pages(spark):
    pages = spark.createDataFrame(
        [(1, None, None, 1), (2, "u", "", 1), (3, "u", "plain words", 1), (3, "u", "plain words", 1), (4, "u", "<p>cut <b", 1), (5, "u", "< & <3 <p", 1)],
        "page_id long, url string, html string, text int")
    found = page_text.extract_text(pages).collect()
    assert sorted((r["page_id"], r["text"], r["n_chars"]) for r in found)[:4] == [(1, "", 0), (2, "", 0), (3, "plain words", 11), (3, "plain words", 11)]
    assert len(found) == 6
    assert page_text.extract_text(pages.limit(0)).count() == 0


def test_url_rules_and_models(spark):
    urls = [None, "", "no scheme", "http://A.Example.NET/en/1?x=/", "http://net/a", "http://xnet/a", "http://net", "http://example.com/de/#a",
            "https://b.org/fr/x", "http://b.org/frx", "x://y://net/"]
    urls += [f"http://good{k}.org/fr/news" for k in range(60)] + [f"http://casino{k}.net/win" for k in range(60)]
    urls += ["http://good7.com/es/news", "http://casino5.com/es/win"]
    pages = spark.createDataFrame([(k, u, "clash") for k, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r["page_id"]: r for r in url_filter.judge_urls(pages).collect()}
    assert [(got[k]["host"], got[k]["path"], got[k]["rule"]) for k in range(11)] == [
        ("", "", None), ("", "", None), ("", "", None), ("a.example.net", "/en/1", "example.net/en/"), ("net", "/a", "net/"), ("xnet", "/a", None),
        ("net", "", None), ("example.com", "/de/", "example.com/de/"), ("b.org", "/fr/x", "org/fr/"), ("b.org", "/frx", None), ("y:", "//net/", None)]
    assert got[3]["verdict"] == "allow" and got[4]["verdict"] == "block"
    assert (got[len(urls) - 2]["verdict"], got[len(urls) - 1]["verdict"]) == ("allow", "block")
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_url_models_read_queries_and_equal_a_plain_version(spark):
    labelled = [(f"http://a{k}.org/fr/x?view=article{k}", True) for k in range(25)] + [(f"http://a{k}.net/x?bonus=win{k}", False) for k in range(25)]
    unknown = ["http://a.com/x?view=article", "http://a.com/x?bonus=win", "view=article", "bonus=win", None, ""]
    urls = [u for u, _ in labelled] + unknown
    got = [r for r in url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()]
    got = [r for _, r in sorted((r["page_id"], r) for r in got)]
    assert [r["verdict"] for r in got[50:54]] == ["allow", "block", "allow", "block"]
    held = spark.createDataFrame([(u,) for u in urls], "u string").select((F.pmod(F.xxhash64(F.coalesce("u", F.lit(""))), F.lit(5)) == 0)).collect()
    counts = {True: Counter(), False: Counter()}
    for (url, good), (out,) in zip(labelled, held):
        text = "\n" * url_filter.ORDER + url + "\n"
        for k in range(url_filter.ORDER, len(text)) if not out else ():
            counts[good].update(text[k - n : k + 1] for n in range(url_filter.ORDER + 1))

    def chance(good: bool, context: str, character: str) -> float:
        followers = [n for gram, n in counts[good].items() if gram[:-1] == context]
        shorter = chance(good, context[1:], character) if context else 1 / url_filter.ALPHABET
        return (counts[good][context + character] + len(followers) * shorter) / (sum(followers) + len(followers)) if followers else shorter

    for row, url in list(zip(got, urls))[48:]:
        text = "\n" * url_filter.ORDER + (url or "") + "\n"
        places = range(url_filter.ORDER, len(text))
        steps = [[math.log(chance(good, text[k - url_filter.ORDER : k], text[k])) for k in places] for good in (True, False)]
        assert row["score"] == pytest.approx((sum(steps[0]) - sum(steps[1])) / len(places), abs=1e-6)


def cheapest(roles: list, costs: chat.Costs) -> float:
    """The least cost over every way to relabel, merge and insert."""
    best = float("inf")
    for new in itertools.product(chat.ROLES, repeat=len(roles)):
        ways = {"start": sum(costs.relabel for a, b in zip(roles, new) if a != b)}
        for role in new:
            after = []
            for last, cost in ways.items():
                after += [cost + costs.merge] if last == role else []
                after += [cost] if last in chat.BEFORE[role] else []
                after += [cost + costs.insert for m in ("user", "assistant") if last in chat.BEFORE[m] and m in chat.BEFORE[role]]
            ways = {role: min(after)} if after else {}
        best = min([best, *ways.values()])
    return best


def test_role_repair_is_the_cheapest(spark):
    names = [*chat.ROLES, None]
    chats = [list(c) for n in (1, 2, 3, 4) for c in itertools.product(names, repeat=n)]
    rows = [(k, t, role, f"t{t}", 0) for k, c in enumerate(chats) for t, role in enumerate(c)]
    out = chat.repair_roles(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int"))
    found = {r["conv_id"]: r["cost"] for r in out.groupBy("conv_id").agg(F.sum("cost").alias("cost")).collect()}
    assert found == {k: cheapest(c, chat.Costs()) for k, c in enumerate(chats)}


def test_turns_with_equal_numbers_can_be_put_in_order(spark, tmp_path):
    rows = [(1, None, "user", "b"), (1, 5, "assistant", "c"), (1, 5, "user", "d"), (1, None, "user", "a")]
    spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").write.parquet(f"{tmp_path}/conversations.parquet")
    turns = chat.repaired_turns(spark, str(tmp_path))
    assert "".join(r["rendered"] for r in turns.orderBy("place").collect()) == "<|user|>\na\nb\n<|assistant|>\nc\n<|user|>\nd\n"


def test_a_conversation_over_many_partitions(spark):
    """One long made-up chat whose turns are all by the user: merged or answered, whichever is cheaper."""
    rows = [(None, k, "user", "t") for k in range(5000)]
    turns = chat.render_turns(chat.repair_roles(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    assert turns.agg(F.sum("cost")).first()[0] == 4999 * chat.Costs().merge
    assert turns.where("turn = 0").first()["rendered"] == "<|user|>\nt\n"


def test_grammar_notes_negation_report_and_target():
    grammar = toxicity.clause_grammar()

    def notes(*symbols: int) -> int:
        state = 0
        for symbol in symbols:
            state, written = grammar.step(state, symbol)
        return written & ~7

    t = toxicity
    assert notes(t.INSULT) == 0
    assert notes(t.NEGATION, t.PLAIN, t.INSULT) == t.NEGATED
    assert notes(t.NEGATION, t.PLAIN, t.PLAIN, t.PLAIN, t.INSULT) == 0
    assert notes(t.REPORT, t.TARGET, t.NEGATION, t.HARM) == t.NEGATED | t.REPORTED | t.AIMED


@pytest.mark.parametrize("text, threats", [
    ("I will hurt you", 1), ("they said: hurt yourself", 1), ("ich werde dich umbringen", 1), ("kill the process", 0), ("you kill. You", 0),
    ("I will go home and then kill time", 0), ("kill, you", 0), ("going to kill and will stab", 2)])
def test_threats_take_several_words(text, threats):
    (made,) = toxicity.B.texts_of(toxicity.pa.array([text]))  # made-up threats
    total, of_threats, *_ = toxicity.clause_figures(made, toxicity.Lexicon({"\n": 0.0}), toxicity.clause_grammar())[0]
    assert total == of_threats == pytest.approx(math.log1p(threats * toxicity.LEAST_WEIGHT))


def test_toxicity_is_learned_from_labels(spark):
    """Made-up insults: every toxic text holds a word that begins with ``grub``."""
    rows = [(k, " ".join(f"{'grub' if k % 4 == 0 and j % 9 == 0 else 'word'}{(k * j) % 17}" for j in range(40)), "x") for k in range(200)]
    rows += [(900, None, "x"), (901, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(100)] + [(3, None)], "doc_id long, toxic int")
    got = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, labels).collect()}
    assert {k for k, s in got.items() if s >= 0.5} == set(range(0, 200, 4))
    shouted = spark.createDataFrame([(1, "grubé tier " * 9), (2, "GRUBÉ TIER " * 9)], "doc_id long, text string")
    accents = spark.createDataFrame([(k, f"{'égrub' if k % 4 == 0 else 'été'} word{k % 7}") for k in range(100)], "doc_id long, text string")
    scores = toxicity.score_toxicity(accents.union(shouted.selectExpr("doc_id + 1000", "replace(replace(text, 'g', 'ég'), 'G', 'ÉG')")), labels)
    loud = {r["doc_id"]: r["score"] for r in scores.where("doc_id > 1000").collect()}
    assert loud[1001] == loud[1002] > 0.5
    assert toxicity.score_toxicity(docs, labels.limit(0)).count() == len(rows)
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0
