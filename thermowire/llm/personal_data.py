"""Find personal data by its form, and more of it by the words that introduce it.

E-mail addresses, IP addresses, card numbers and phone numbers in standard
form are found by rules.  They are the seeds: the one to three words before
them are patterns ("call me at", "tel").  A pattern is trusted as far as the
places where its words stand lead to known personal data of one kind.  What
a trusted pattern introduces, and what roughly looks like that kind (a phone
number without its country, an address written with "(at)"), is personal
data too.  It counts as known in the next round, wherever it stands, and so
can make more patterns trusted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowire.llm import bytehash as B
from thermowire.llm.tables import read_table, stored
from thermowire.llm.text import small_enough

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)

#: Words of the longest pattern.
PATTERN_WORDS = 3
#: Different known values that a pattern must introduce before it is trusted.
SUPPORT = 3
#: Least share of a pattern's places that lead to known values.
CONFIDENCE = 0.5
#: Patterns whose places are counted in one pass over the texts.
PATTERN_BLOCK = 500_000

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# What only resembles the kinds above.
_LOOSE_DOMAIN = re.compile(r" ?(?:@|[(\[]at[)\]]) ?[A-Za-z0-9-]+(?:(?:\.| ?[(\[]dot[)\]] ?)[A-Za-z0-9-]+)*", re.IGNORECASE)
_LOOSE_IP = re.compile(r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])")
_LOOSE_NUMBER = re.compile(r"(?<![0-9A-Za-z+.])\(?[0-9](?:[ ()./-]{0,2}[0-9])++(?![0-9A-Za-z])")

_NOT_DIGIT = re.compile(r"[^0-9]+")
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_WORD_BYTES = B.byte_table("".join(chr(i) for i in range(128) if not chr(i).isalnum()))
_LOWER = {i: i + 32 for i in range(65, 91)}

_MENTION = "array<struct<known: boolean, kind: int, start: int, end: int, value: string, before: array<string>>>"


def _addresses(text: str, domain: re.Pattern) -> Iterator[tuple[int, int]]:
    """Matches of ``domain`` with the longest name that can stand before them."""
    end = last = 0
    for found in domain.finditer(text):
        before = text[max(end, last) : found.start()]
        name = len(before) - len(before.rstrip(_LOCAL))
        last = found.start()
        if name:
            end = found.end()
            yield found.start() - name, end


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """``kind, start, end`` of personal data in standard form, in code points."""
    found = [(EMAIL, *span) for span in _addresses(text, _DOMAIN)]
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") for part in m[0].split(".")]
        if all(len(part) < 4 and int(part or 0) < 256 for part in parts):
            found.append((IP, *m.span()))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((CARD, *m.span()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            found.append((PHONE, *m.span()))
    return found


def loose_spans(text: str) -> list[tuple[int, int, int]]:
    """``kind, start, end`` of what might be personal data; a number can be of two kinds."""
    found = [(EMAIL, *span) for span in _addresses(text, _LOOSE_DOMAIN)]
    found += [(IP, *m.span()) for m in _LOOSE_IP.finditer(text)]
    for m in _LOOSE_NUMBER.finditer(text):
        n = len(_NOT_DIGIT.sub("", m[0]))
        found += [(kind, *m.span()) for kind, fits in ((CARD, 12 <= n <= 19), (PHONE, 7 <= n <= 15)) if fits]
    return found


def words_before(text: str, start: int) -> list[str]:
    """The last word before ``start``, the last two and so on, in lower case."""
    reach = 64
    while True:
        begin = max(0, start - reach)
        words = _WORD.findall(text[begin:start].translate(_LOWER))
        if begin == 0 or len(words) > PATTERN_WORDS:  # the first word may be cut
            break
        reach *= 8
    words = words[-PATTERN_WORDS:]
    return [" ".join(words[-n:]) for n in range(1, len(words) + 1)]


def _mentions(text: str) -> list[dict]:
    if not re.search("[0-9@]|[(\\[][Aa][Tt][)\\]]", text):
        return []
    known = strict_spans(text)
    taken = sorted((start, end) for _, start, end in known)
    starts = [start for start, _ in taken]
    ends = np.maximum.accumulate([0, *[end for _, end in taken]])
    loose = loose_spans(text)
    free = [ends[k] <= start for (_, start, end), k in zip(loose, np.searchsorted(starts, [end for *_, end in loose]))]
    spans = [(True, *span) for span in known] + [(False, *span) for span, alone in zip(loose, free) if alone]

    def value(kind: int, start: int, end: int) -> str:
        return text[start:end].translate(_LOWER) if kind in (EMAIL, IP) else _NOT_DIGIT.sub("", text[start:end])

    return [{"known": sure, "kind": kind, "start": start, "end": end, "value": value(kind, start, end), "before": words_before(text, start)}
            for sure, kind, start, end in spans]


def find_mentions(texts: DataFrame) -> DataFrame:
    """``row, mentions`` of each text (``row, text``): what is personal data by its form, and what resembles it."""
    B.ship_to_workers(__name__)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("known", pa.bool_()), ("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()),
                                   ("value", pa.string()), ("before", pa.list_(pa.string()))]))
        for batch in batches:
            found = [_mentions(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(found, kind)], ["row", "mentions"])

    return texts.mapInArrow(find, f"row {texts.schema['row'].dataType.simpleString()}, mentions {_MENTION}")


def _word_hashes(texts: B.Texts, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words that lie in one text."""
    starts, ends, rows = texts.spans(_WORD_BYTES)
    runs = B.PrefixHash(B.PrefixHash.of_bytes(B.LOWER[texts.data]).of(starts, ends)).of_length(n)
    return runs[rows[: len(runs)] == rows[len(rows) - len(runs) :]]


def count_places(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """How often the words of each of ``patterns`` (``pattern``) stand in ``texts`` (``text``): ``pattern, places``.

    The patterns are looked for in blocks of bounded size, each in one pass over the texts.
    """
    B.ship_to_workers(__name__)
    blocks = -(-patterns.count() // PATTERN_BLOCK)
    out = None
    for block in range(blocks):
        wanted = patterns.where(F.pmod(F.xxhash64("pattern"), F.lit(blocks)) == block)
        names = sorted(row["pattern"] for row in wanted.collect())
        hashes = np.zeros(len(names), dtype=np.uint64)
        lengths = np.array([name.count(" ") + 1 for name in names])
        for n in range(1, PATTERN_WORDS + 1):
            some = np.flatnonzero(lengths == n)
            column = pa.array([names[k] for k in some], pa.string())
            hashes[some] = np.concatenate([np.zeros(0, dtype=np.uint64), *[_word_hashes(t, n) for t in B.texts_of(column)]])
        order = np.argsort(hashes)
        keys = hashes[order]

        def count(batches: Iterator[pa.RecordBatch], keys: np.ndarray = keys, order: np.ndarray = order) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(keys), dtype=np.int64)
            for batch in batches:
                for some in B.texts_of(batch.column("text")):
                    for n in range(1, PATTERN_WORDS + 1):
                        found = _word_hashes(some, n)
                        at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
                        total += np.bincount(at[keys[at] == found], minlength=len(keys))
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(order[used]), pa.array(total[used])], ["number", "places"])

        counted = texts.select("text").mapInArrow(count, "number long, places long").groupBy("number").agg(F.sum("places").alias("places"))
        named = texts.sparkSession.createDataFrame(list(enumerate(names)), "number long, pattern string")
        part = counted.join(small_enough(named), "number").select("pattern", "places")
        out = part if out is None else out.unionByName(part)
    return out if out is not None else patterns.select("pattern", F.lit(0).cast("long").alias("places"))


def learn_values(mentions: DataFrame, texts: DataFrame, support: int = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """The values that only resemble personal data but are: ``kind, value, score``.

    A value is one if it stands elsewhere in standard form, or if a trusted
    pattern introduces it; ``score`` is then the pattern's confidence.
    ``mentions``: the rows of :func:`find_mentions`, one for each mention.
    """
    values = stored(mentions.groupBy("kind", "value").agg(F.bool_or("known").alias("known"), F.bool_or(~F.col("known")).alias("loose")), "values")
    sure = values.where("known AND loose").select("kind", "value", F.lit(1.0).alias("score"))
    uses = mentions.select("kind", "value", F.explode("before").alias("pattern")).groupBy("kind", "value", "pattern").agg(F.count(F.lit(1)).alias("n"))
    graph = stored(uses.join(values.select("kind", "value", "known"), ["kind", "value"]), "pattern-uses")
    useful = stored(graph.groupBy("kind", "pattern").agg(F.count_if("known").alias("seeds"), F.count(F.lit(1)).alias("all"))
                    .where((F.col("all") > support) & (F.col("seeds") < F.col("all"))), "patterns")
    if useful.where(F.col("seeds") >= support).isEmpty():
        return sure
    places = count_places(texts, useful.select("pattern").distinct())
    graph = stored(graph.join(useful.select("kind", "pattern"), ["kind", "pattern"]).join(places, "pattern"), "pattern-graph")
    learned, n_learned = values.limit(0).select("kind", "value", F.lit(0.0).alias("score")), 0
    while True:
        scored = graph.join(learned, ["kind", "value"], "left").withColumn(
            "score", F.when(F.col("known"), 1.0).otherwise(F.coalesce("score", F.lit(0.0))))
        trusted = scored.groupBy("kind", "pattern").agg(
            (F.sum(F.col("n") * F.col("score")) / F.max("places")).alias("trust"), F.count_if(F.col("score") > 0).alias("backed")
        ).where((F.col("trust") >= confidence) & (F.col("backed") >= support))
        learned = stored(graph.where(~F.col("known")).join(trusted, ["kind", "pattern"]).groupBy("kind", "value").agg(
            F.least(F.max("trust"), F.lit(1.0)).alias("score")), "learned-values")
        before, n_learned = n_learned, learned.count()
        if n_learned == before:
            return sure.unionByName(learned)


def find_personal_data(docs: DataFrame, support: int = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """Where personal data stands in each of ``docs`` (``doc_id``, ``text``; more columns are ignored).

    Returns a row for each row: ``doc_id`` and ``spans``, an array of
    ``start, kind, end, learned`` in order.  Positions are code points from 0,
    ``end`` is exclusive, ``kind`` is an index into :data:`KINDS`, and
    ``learned`` marks what only its pattern or a known twin gave away.  A null
    or empty text has no spans; ids may repeat or be missing.  ``support`` and
    ``confidence`` say when a pattern is trusted.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    rows = docs.select(F.struct(F.monotonically_increasing_id().alias("number"), "doc_id").alias("row"), text)
    seen = stored(find_mentions(rows), "mentions").select("row.number", "row.doc_id", "mentions")
    mentions = seen.select("number", F.inline("mentions"))
    values = learn_values(mentions, docs.select(text), support, confidence)
    found = mentions.where(~F.col("known")).join(small_enough(values), ["kind", "value"])
    span = F.struct("start", F.max_by("kind", F.struct("score", "kind")).alias("kind"), "end", F.lit(True).alias("learned"))
    found = found.groupBy("number", "start", "end").agg(span.alias("span")).groupBy("number").agg(F.collect_list("span").alias("more"))
    strict = F.transform(F.filter("mentions", lambda m: m["known"]), lambda m: F.struct(
        m["start"].alias("start"), m["kind"].alias("kind"), m["end"].alias("end"), F.lit(False).alias("learned")))
    joined = seen.join(found, "number", "left")
    return joined.select("doc_id", F.array_sort(F.when(F.col("more").isNull(), strict).otherwise(F.concat(strict, "more"))).alias("spans"))


def _written(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: how much of each standard form, and where all of it stands."""
    found = find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    strict = F.filter("spans", lambda s: ~s["learned"])
    kinds = F.transform(strict, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_written(strict), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))
