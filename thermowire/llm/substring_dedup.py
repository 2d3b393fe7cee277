"""Remove long substrings that already start earlier in the corpus.

No suffixes are sorted: repeats are found by grouping 64-bit hashes of
strings that the content itself chooses.  Each window of 100 bytes elects the 50-byte
string in it with the smallest hash, its *anchor*, so equal windows elect
equal anchors.  An anchor comes with its *span*, the common context of all
windows that elect it.

1. Anchors are sorted externally by the hashes of string and span, and by place.  Where a span
   recurs, all its windows are repeats.  Where an anchor has different
   spans, only some windows may be shared.
2. Only those windows are then sorted by their own hashes, and all but the
   first of each are repeats.

Before each sort, a task settles what it can among its own rows, and passes
on at most two rows for each anchor.  So a passage that stands in every
third document does not gather in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowire.llm import bytehash as B
from thermowire.llm.tables import read_table, stored
from thermowire.llm.text import small_enough

#: Bytes of a repeat at least.
LENGTH = 100
#: Low bits of a sampling key that hold a position, so that the first of equal hashes wins.
_POSITION_BITS = np.uint64((1 << 32) - 1)

#: What is known of some windows: nothing; that their anchor has other spans; that they repeat; that each must be compared.
OPEN, SHARED, REPEATED, COMPARE = range(4)

_ROWS = "anchor long, span long, doc long, place long"


def _pack(start: np.ndarray, n: np.ndarray, state: np.ndarray) -> np.ndarray:
    """First window, number of windows (128 at most) and state in one long that sorts by the first."""
    return (start.astype(np.int64) << 9) | ((n.astype(np.int64) - 1) << 2) | state


def _unpack(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return place >> 9, ((place >> 2) & 127) + 1, place & 3


def sample_anchors(texts: B.Texts, length: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, span hash, row, first window (in the slice) and number of windows of each elected anchor."""
    k = length // 2
    prefix = B.PrefixHash.of_bytes(texts.data)
    hashes = prefix.of_length(k)
    n, width = len(hashes), length - k + 1
    if n < width:
        return tuple(np.zeros(0, dtype=t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    keys = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    keys[:n] = (hashes & ~_POSITION_BITS) | np.arange(n, dtype=np.uint64)
    blocks = keys.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[: n - width + 1]
    behind = np.minimum.accumulate(blocks, axis=1).ravel()[width - 1 : n]
    elected = (np.minimum(ahead, behind) & _POSITION_BITS).astype(np.int64)
    valid = np.ones(len(elected) + 1, dtype=bool)
    valid[-1] = False
    ends = texts.bounds[1:]
    for end in ends[ends < len(elected) + length]:
        valid[max(0, end - length + 1) : end] = False  # these windows would cross into the next text
    change = np.r_[True, elected[1:] != elected[:-1], True]
    first = np.flatnonzero(valid[:-1] & (change[:-1] | ~np.r_[False, valid[:-2]]))
    last = np.flatnonzero(valid[:-1] & (change[1:] | ~valid[1:]))
    anchor = elected[first]
    spans = B.mix(prefix.of(first, last + length) + (anchor - first).astype(np.uint64))
    return hashes[anchor], spans, texts.row_of(first), first, last - first + 1


def _groups(anchor: np.ndarray, span: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, ...]:
    """For sorted rows: group number, rank of the span in its group, and whether the row repeats an earlier one."""
    new_anchor = np.r_[True, anchor[1:] != anchor[:-1]]
    new_span = new_anchor | np.r_[True, span[1:] != span[:-1]]
    group, spans = np.cumsum(new_anchor) - 1, np.cumsum(new_span) - 1
    rank = spans - spans[np.flatnonzero(new_anchor)][group]
    head = np.flatnonzero(new_span)[spans]
    return group, rank, (doc != doc[head]) | (start != start[head])


def _settle_locally(anchor: np.ndarray, span: np.ndarray, doc: np.ndarray, start: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """Rows for the sort; those that are settled already get a random anchor, which spreads them."""
    order = np.lexsort((start, doc, span, anchor))
    anchor, span, doc, start, n = (x[order] for x in (anchor, span, doc, start, n))
    state = np.zeros(len(order), dtype=np.int64)
    if len(order):
        group, rank, repeated = _groups(anchor, span, doc, start)
        several = np.bincount(group, weights=rank)[group] > 0
        state = np.where(repeated, REPEATED, np.where(rank > 1, COMPARE, np.where(several, SHARED, OPEN)))
        anchor = np.where(state >= REPEATED, B.mix(anchor + B.mix(doc.astype(np.uint64)) + start.astype(np.uint64)), anchor)
    return pa.RecordBatch.from_arrays(
        [pa.array(anchor.view(np.int64)), pa.array(span.view(np.int64)), pa.array(doc), pa.array(_pack(start, n, state))],
        ["anchor", "span", "doc", "place"])


def _anchor_rows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column("doc").to_numpy()
            for texts in B.texts_of(batch.column("text")):
                anchor, span, row, first, n = sample_anchors(texts, length)
                yield _settle_locally(anchor, span, docs[texts.first + row], first - texts.bounds[row], n)

    return run


def _window_rows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each window in the ``places`` of a text."""
        for batch in batches:
            docs, places = batch.column("doc").to_numpy(), batch.column("places")
            for texts in B.texts_of(batch.column("text")):
                own = places.slice(texts.first, len(texts))
                start, n, _ = _unpack(own.flatten().to_numpy())
                row = np.repeat(np.repeat(np.arange(len(texts)), own.value_lengths().to_numpy()), n)
                start = np.repeat(start, n) + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
                at = start + texts.bounds[row]
                inside = at + length <= texts.bounds[row + 1]
                row, start, at = row[inside], start[inside], at[inside]
                hashes = B.PrefixHash.of_bytes(texts.data).of(at, at + length)
                yield _settle_locally(hashes, np.zeros_like(hashes), docs[texts.first + row], start, np.ones_like(start))

    return run


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted rows, the windows that repeat earlier ones and those that must be compared one by one."""
    def settled(rows: list[np.ndarray]) -> pa.RecordBatch:
        anchor, span, doc, place = rows
        start, n, state = _unpack(place)
        if len(doc):
            group, rank, repeated = _groups(anchor, span, doc, start)
            several = np.bincount(group, weights=rank + (state == SHARED))[group] > 0
            state = np.where(state >= REPEATED, state, np.where(repeated, REPEATED, np.where(several, COMPARE, OPEN)))
        out = state >= REPEATED
        return pa.RecordBatch.from_arrays([pa.array(doc[out]), pa.array(_pack(start, n, state)[out])], ["doc", "place"])

    held = [np.zeros(0, dtype=np.int64)] * 4
    for batch in batches:
        rows = [np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns)]
        cut = int(np.searchsorted(rows[0], rows[0][-1])) if len(rows[0]) else 0
        held = [r[cut:] for r in rows]
        yield settled([r[:cut] for r in rows])
    yield settled(held)


def _sorted_out(rows: DataFrame, name: str) -> DataFrame:
    ordered = rows.repartition("anchor").sortWithinPartitions("anchor", "span", "doc", "place")
    return stored(ordered.mapInArrow(_settle, "doc long, place long"), name)


def _merged(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Join the bytes of repeated windows into maximal runs: start, end, start, end."""
        for batch in batches:
            runs = []
            for places in batch.column("places"):
                start, n, _ = _unpack(np.sort(places.values.to_numpy()))
                end = np.maximum.accumulate(start + n - 1 + length)
                new = np.r_[True, start[1:] > end[:-1]]
                runs.append(np.column_stack([start[new], end[np.r_[new[1:], True]]]).ravel())
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(runs, pa.list_(pa.int64()))], ["doc", "runs"])

    return run


def number_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``doc``: a number for each different text, in the order of the ids.

    That is the id where it belongs to one text.  Rows without an id, and all
    but one of the texts that share an id, get numbers behind all ids, drawn
    from their text.
    """
    texts = docs.select("doc_id", F.col("text").cast("string"))
    last = F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64("text"), 2)
    repeated = stored(texts.where(F.col("doc_id").isNotNull()).groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return texts.withColumn("doc", F.coalesce(F.col("doc_id").cast("long"), last))
    owners = texts.join(small_enough(repeated), "doc_id").groupBy("doc_id").agg(F.min(F.xxhash64("text")).alias("owner"))
    owned = F.col("owner").isNull() | (F.col("owner") == F.xxhash64("text"))
    return texts.join(small_enough(owners), "doc_id", "left").select(
        "doc_id", "text", F.coalesce(F.when(owned, F.col("doc_id").cast("long")), last).alias("doc"))


def repeated_runs(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc`` and ``runs`` of those ``texts`` (``doc``, ``text``) that repeat anything: starts and ends of the repeated bytes, in turn."""
    B.ship_to_workers(__name__)
    texts = texts.select("doc", "text")
    spans = _sorted_out(texts.mapInArrow(_anchor_rows(length), _ROWS), "spans")
    state = F.col("place") % 4
    compare = stored(
        spans.where(state == COMPARE).groupBy("doc").agg(F.sort_array(F.collect_set("place")).alias("places")), "compare")
    windows = _sorted_out(texts.join(small_enough(compare), "doc").mapInArrow(_window_rows(length), _ROWS), "windows")
    places = spans.unionByName(windows).where(state == REPEATED).groupBy("doc").agg(F.collect_list("place").alias("places"))
    return stored(places.mapInArrow(_merged(length), "doc long, runs array<long>"), "runs")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, removed, spans = [], [], []
        for text, runs in zip(batch.column("text"), batch.column("runs")):
            data = text.as_buffer() if text.is_valid else b""
            data, runs = memoryview(data), runs.as_py() or []
            edges = [0, *runs, len(data)]
            texts.append(b"".join(data[a:b] for a, b in zip(edges[0::2], edges[1::2])))
            removed.append(len(data) - len(texts[-1]))
            spans.append(len(runs) // 2)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(texts, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
            ["doc_id", "kept", "n_removed", "n_spans"])


def cut_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, kept, n_removed, n_spans`` for every row of ``docs`` (``doc_id``, ``text``; more columns are ignored).

    ``kept`` holds the UTF-8 bytes of the text without every byte that lies
    in a string of ``length`` bytes (4 to 128) which also starts earlier: in a document
    with a smaller id, or further ahead in the same one.  It may break inside
    a character.  A null text is empty, and texts shorter than ``length``
    stay whole.  Repeated rows count as one document.  Different texts never
    do: rows without an id, or with an id that another text has already,
    come last, each text for itself.  Ids lie below 2 ** 62.
    """
    if not 4 <= length <= 128:
        raise ValueError("length must lie between 4 and 128 bytes")
    texts = number_texts(docs)
    runs = repeated_runs(texts, length)
    id_type = dict(docs.dtypes)["doc_id"]
    return texts.join(small_enough(runs), "doc", "left").mapInArrow(
        _cut, f"doc_id {id_type}, kept binary, n_removed long, n_spans long")


def repeated_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of every document repeat earlier text, and the digest of what is left."""
    kept = cut_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select(
        "doc_id", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))
