"""Quality rules: figures of each text, and how often its lines recur across the documents of a host.

A line is hashed by its words, regardless of case and spacing.  Per host, a
line that stands in too many different documents is boilerplate and is
removed; a document that holds too few words without such lines is depleted.

Copies of one document share all their lines, yet those are no boilerplate.
So next to its documents, each frequent line counts the *families* it stands
in: a family is the smallest five-word hash of what a text holds besides
frequent lines.  Pages of one template differ there, however little they
hold of their own; copies do not.  A long line that begins or ends like a
frequent one is an edited copy of it and tells no more than that line, so
that near copies are one family too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowire.llm import bytehash as B
from thermowire.llm.tables import read_table, stored
from thermowire.llm.text import id_or_last, small_enough

#: Texts of fewer words fail.
MIN_WORDS = 50
#: Texts fail if more than this share of their words lies in repeated windows of three words.
MAX_REPEATED = 0.5
#: A line is boilerplate if it stands in more documents of its host than this share, and this number.
LINE_SHARE, LINE_DOCUMENTS = 0.005, 20
#: ... provided that those documents belong to at least this many families for each document.
FAMILY_SHARE = 0.25

#: Words at either end by which an edited line is known, if it has twice as many.
END_WORDS = 5

SYMBOLS = "#*$%&|<>"

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_OWN = ["doc_id", "host", "text_hash"]
_STATS_SCHEMA = (
    "doc_id long, host string, text_hash long, " + ", ".join(f"{c} long" for c in _COUNTS)
    + ", lines array<struct<key: long, words: int, low: int, head: int, tail: int>>"
)


def _figures(texts: B.Texts) -> dict[str, np.ndarray]:
    """Counts and line hashes of each text of a slice."""
    n, data = len(texts), texts.data
    starts, ends, rows = texts.spans(B.NOT_WHITE)
    words = np.bincount(rows, minlength=n)
    hashes = B.PrefixHash.of_bytes(B.LOWER[data]).of(starts, ends)
    exact = B.PrefixHash.of_bytes(data)
    exact_words = B.PrefixHash(exact.of(starts, ends))

    threes = exact_words.of_length(3)
    inside = rows[: len(threes)] == rows[len(rows) - len(threes):]
    at = np.flatnonzero(inside)
    _, group, times = np.unique(B.within_rows(threes[at], rows[at]), return_inverse=True, return_counts=True)
    covered = np.zeros(len(rows), dtype=bool)
    for k in range(3):
        covered[at[times[group] > 1] + k] = True

    line_starts, line_ends, line_rows = texts.spans(B.NOT_LINE_FEED)
    first, last = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
    has_word = last > first
    line_starts, line_ends, line_rows, first, last = (
        x[has_word] for x in (line_starts, line_ends, line_rows, first, last))
    same = B.within_rows(exact.of(line_starts, line_ends), line_rows)
    _, earliest = np.unique(same, return_index=True)
    again = np.ones(len(same), dtype=bool)
    again[earliest] = False

    by_word = B.PrefixHash(hashes)
    keys = by_word.of(first, last)
    _, once = np.unique(B.within_rows(keys, line_rows), return_index=True)
    once.sort()
    _, group = np.unique(B.within_rows(keys, line_rows), return_inverse=True)
    total = np.bincount(group, weights=last - first)

    def short(values: np.ndarray) -> np.ndarray:
        return (values >> np.uint64(32)).astype(np.uint32).view(np.int32)

    low = short(keys)
    size = last - first
    fives = by_word.of_length(5)
    line_of = np.repeat(np.arange(len(size)), size)
    smallest = np.full(len(line_of), np.iinfo(np.int32).max, dtype=np.int32)
    at = np.flatnonzero(line_of[: len(fives)] == line_of[len(line_of) - len(fives):])
    smallest[at] = short(fives[at])
    if len(size):
        low = np.where(size >= 5, np.minimum.reduceat(smallest, first), low)
    brief = size < 2 * END_WORDS
    reach = np.minimum(size, END_WORDS)

    return {
        "n_words": words,
        "word_chars": texts.count((B.BEGINS_CHARACTER & B.NOT_WHITE)[data]),
        "n_symbols": texts.count(~B.byte_table(SYMBOLS)[data]),
        "n_dup_lines": np.bincount(line_rows[again], minlength=n),
        "n_repeat_words": np.bincount(rows[covered], minlength=n),
        "line_key": keys[once].view(np.int64),
        "line_words": total[group[once]].astype(np.int32),
        "line_low": low[once],
        "line_head": np.ma.array(short(by_word.of(first, first + reach)), mask=brief)[once],
        "line_tail": np.ma.array(short(by_word.of(last - reach, last)), mask=brief)[once],
        "line_bounds": np.searchsorted(line_rows[once], np.arange(n + 1)).astype(np.int32),
    }


def _stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in B.texts_of(batch.column("text")):
            got = _figures(texts)
            lines = pa.ListArray.from_arrays(
                pa.array(got["line_bounds"]),
                pa.StructArray.from_arrays(
                    [pa.array(got["line_key"]), pa.array(got["line_words"]), pa.array(got["line_low"]),
                     *(pa.array(got[c].data, mask=got[c].mask) for c in ("line_head", "line_tail"))],
                    ["key", "words", "low", "head", "tail"]))
            own = batch.slice(texts.first, len(texts))
            yield pa.RecordBatch.from_arrays(
                [*(own.column(c) for c in _OWN), *(pa.array(got[c].astype(np.int64)) for c in _COUNTS),
                 lines],
                [*_OWN, *_COUNTS, "lines"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts without the lines whose hashes ``cut`` lists."""
    for batch in batches:
        texts, cuts = batch.column("text"), batch.column("cut")
        if cuts.null_count < len(batch):
            at = np.flatnonzero(cuts.is_valid().to_numpy(zero_copy_only=False))
            left = [_without(text, cut) for text, cut in zip(texts.take(pa.array(at)).to_pylist(), cuts.take(pa.array(at)).to_pylist())]
            texts = pc.replace_with_mask(texts, cuts.is_valid(), pa.array(left, texts.type))
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in _OWN), texts], [*_OWN, "text"])


def _without(text: str, cut: list[int]) -> str:
    """``text`` without the lines whose hashes are in ``cut``; the others stay as they are."""
    (whole,) = B.texts_of(pa.array([text]))
    starts, ends, _ = whole.spans(B.NOT_WHITE)
    words = B.PrefixHash(B.PrefixHash.of_bytes(B.LOWER[whole.data]).of(starts, ends))
    breaks = np.flatnonzero(whole.data == 10)
    line_of = np.searchsorted(breaks, starts)
    first, last = (np.searchsorted(line_of, np.arange(len(breaks) + 1), side=side) for side in ("left", "right"))
    gone = (last > first) & np.isin(words.of(first, last).view(np.int64), cut)
    return "\n".join(line for line, drop in zip(text.split("\n"), gone) if not drop)


def _host(column: str) -> Column:
    """Name of a document's host; those without one share a name of their own."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


def _families(lines: DataFrame, frequent: DataFrame) -> DataFrame:
    """``row, family`` of the texts that hold ``frequent`` lines; those that hold nothing else are one family."""
    known = frequent.select("host", "key", F.lit(True).alias("known"))
    marked = lines.join(small_enough(known), ["host", "key"], "left")
    for end in ("head", "tail"):
        ends = frequent.where(F.col(end).isNotNull()).select("host", end, F.lit(True).alias(f"same_{end}")).distinct()
        marked = marked.join(small_enough(ends), ["host", end], "left")
    own = F.coalesce("known", "same_head", "same_tail").isNull()
    return marked.groupBy("row").agg(F.max("known").alias("known"), F.min(F.when(own, F.col("low"))).alias("family")).where("known").select(
        "row", F.coalesce("family", F.lit(0)).alias("family"))


def judge_quality(docs: DataFrame, host: str = "source", min_words: int = MIN_WORDS,
                  max_repeated: float = MAX_REPEATED, line_share: float = LINE_SHARE,
                  line_documents: int = LINE_DOCUMENTS) -> DataFrame:
    """Judge each row of ``docs`` (``doc_id``, ``text`` and a host column; more columns are ignored).

    Returns a row for each row of ``docs``: ``doc_id, host, text_hash,
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    n_boilerplate_words, boilerplate, kept``; ``boilerplate`` lists the hashes of the lines to
    remove, which :func:`remove_boilerplate` takes, and is null where there are none.  A null or empty text has no words and fails; rows without a host
    form a host of their own; repeated rows are judged alike.  A document is
    depleted if fewer than ``min_words`` are left without boilerplate lines.
    """
    B.ship_to_workers(__name__)
    named = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"),
        _host(host).alias("host"), F.xxhash64("text").alias("text_hash"))
    stats = stored(named.mapInArrow(_stats, _STATS_SCHEMA).withColumn("row", F.monotonically_increasing_id()), "quality")
    lines = stats.select("row", "host", F.explode("lines").alias("line")).select("row", "host", "line.*")
    hosts = stats.groupBy("host").agg(F.count(F.lit(1)).alias("host_documents"))
    frequent = stored(
        lines.groupBy("host", "key").agg(F.count(F.lit(1)).alias("documents"), F.min("head").alias("head"), F.min("tail").alias("tail"))
        .where(F.col("documents") > line_documents)
        .join(hosts, "host").where(F.col("documents") > line_share * F.col("host_documents"))
        .select("host", "key", "documents", "head", "tail"), "frequent-lines")
    holders = stored(
        lines.select("row", "host", "key", "words").join(small_enough(frequent.select("host", "key", "documents")), ["host", "key"])
        .join(_families(lines, frequent), "row"), "frequent-line-holders")
    boilerplate = (
        holders.groupBy("host", "key", "documents", "family").agg(F.lit(1).alias("one"))
        .groupBy("host", "key", "documents").agg(F.count(F.lit(1)).alias("families"))
        .where(F.col("families") >= FAMILY_SHARE * F.col("documents"))
        .select("host", "key")
    )
    removed = holders.join(boilerplate, ["host", "key"]).groupBy("row").agg(
        F.sum("words").alias("removed"), F.collect_list("key").alias("boilerplate"))
    gone = F.coalesce(F.col("removed"), F.lit(0))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return stats.drop("lines").join(removed, "row", "left").select(
        *_OWN, *_COUNTS, failed.alias("base_failed"), gone.alias("n_boilerplate_words"), "boilerplate",
        (~failed & (F.col("n_words") - gone >= min_words)).alias("kept"))


def remove_boilerplate(docs: DataFrame, judged: DataFrame, host: str = "source") -> DataFrame:
    """The texts of ``docs`` without the boilerplate lines that :func:`judge_quality` found in them.

    Returns ``doc_id, host, text_hash, text`` for each row; ``text_hash`` is that of
    the text as it was, as in ``judged``.  Other lines stay as they are, also
    empty ones.  Texts without boilerplate are unchanged, null included.
    """
    B.ship_to_workers(__name__)
    cuts = judged.where("boilerplate is not null").select(
        id_or_last(F.col("doc_id")).alias("id"), "host", "text_hash", F.col("boilerplate").alias("cut")).dropDuplicates(["id", "host", "text_hash"])
    texts = docs.select(
        F.col("doc_id").cast("long"), _host(host).alias("host"), F.xxhash64("text").alias("text_hash"),
        F.col("text").cast("string"), id_or_last(F.col("doc_id")).alias("id"))
    return texts.join(small_enough(cuts), ["id", "host", "text_hash"], "left").select(*_OWN, "text", "cut").mapInArrow(
        _cut, "doc_id long, host string, text_hash long, text string")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures and verdict for every document of the corpus, and a digest of its text without boilerplate lines."""
    docs = read_table(spark, tables_dir, "documents")
    judged = stored(judge_quality(docs), "judged")
    digests = remove_boilerplate(docs, judged).select(
        id_or_last(F.col("doc_id")).alias("id"), "host", "text_hash", F.sha2(F.coalesce("text", F.lit("")), 256).alias("left_sha256"))
    digests = digests.groupBy("id", "host", "text_hash").agg(F.first("left_sha256").alias("left_sha256"))  # repeated rows are alike
    return judged.withColumn("id", id_or_last(F.col("doc_id"))).join(digests, ["id", "host", "text_hash"]).drop(
        "id", "host", "text_hash", "boilerplate")


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` without those that the quality rules reject; each row is judged by its own text, also if ids are null or repeat."""
    kept = judge_quality(docs).where("kept").select(id_or_last(F.col("doc_id")).alias("id"), "host", "text_hash").distinct()
    same = (id_or_last(docs["doc_id"]) == kept["id"]) & (_host("source") == kept["host"]) & (F.xxhash64(docs["text"]) == kept["text_hash"])
    return docs.join(kept, same, "left_semi").select(*docs.columns)
