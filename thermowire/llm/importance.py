"""Draw documents that resemble a target text collection, by importance resampling.

Documents and target are compared by how often runs of one or two words
fall into each of a fixed number of buckets.  A bucket that is commoner in
the target than in the corpus has a positive gain; a document's weight is
the mean gain of its word runs.  Adding Gumbel noise to the weights and
keeping the highest sums draws without replacement, each document in
proportion to its importance.

Most word runs repeat.  So each batch of texts interns its runs in an
open-addressed table, and works out buckets once for each distinct run.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowire.llm import bytehash as B
from thermowire.llm.ranking import numbered
from thermowire.llm.tables import read_table, stored

#: Buckets that word runs are hashed into.
BUCKETS = 10_000
#: Documents of fewer words are never drawn.
MIN_WORDS = 20
#: Documents drawn of each hundred that are long enough.
PERCENT = 25
#: Words whose runs are interned together; a longer text takes several tables.
TABLE_WORDS = 300_000

_WORD_BYTES = B.byte_table("".join(chr(i) for i in range(128) if not chr(i).isalnum()))


def _equal_bytes(data: bytes, starts: np.ndarray, lengths: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the runs ``a`` and ``b`` hold the same bytes; ``data`` has eight spare bytes at its end."""
    same = lengths[a] == lengths[b]
    eights = np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))
    for done in range(0, 64, 8):
        rest = np.flatnonzero(same & (lengths[a] > done))
        if not len(rest):
            return same
        beyond = np.maximum(8 - (lengths[a[rest]] - done), 0).astype(np.uint64) * np.uint64(8)
        differ = eights[starts[a[rest]] + done] ^ eights[starts[b[rest]] + done]
        same[rest] = (differ << beyond) == 0
    for k in np.flatnonzero(same & (lengths[a] > 64)):
        x, y, n = starts[a[k]], starts[b[k]], lengths[a[k]]
        same[k] = data[x : x + n] == data[y : y + n]
    return same


def intern_runs(data: bytes, starts: np.ndarray, lengths: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A table slot for each run of bytes, and the run that each slot was made for (-1: free).

    ``keys``: 64-bit hashes of the runs.  Equal runs share a slot.  Runs that
    differ never do, even where their hashes agree.
    """
    size = 1 << (2 * len(starts)).bit_length()
    owners = np.full(size, -1, dtype=np.int64)
    slots = (keys & np.uint64(size - 1)).astype(np.int64)
    searching = np.arange(len(starts))
    while len(searching):
        at = slots[searching]
        free = owners[at] < 0
        owners[at[free]] = searching[free]
        held = owners[at]
        found = keys[held] == keys[searching]
        found[found] = _equal_bytes(data, starts, lengths, searching[found], held[found])
        searching = searching[~found]
        slots[searching] = (slots[searching] + 1) & (size - 1)
    return slots, owners


def _word_runs(texts: B.Texts) -> Iterator[tuple[tuple[bytes, np.ndarray, np.ndarray, np.ndarray], np.ndarray]]:
    """The runs of one and two words in blocks, as :func:`intern_runs` takes them, and the rows they stand in.

    The words are joined by single spaces.  A pair's hash follows from those of its words.
    """
    starts, ends, rows = texts.spans(_WORD_BYTES)
    for first in range(0, len(starts), TABLE_WORDS):
        block = slice(first, first + TABLE_WORDS + 1)  # one word more ends the last pair
        lengths, owner = (ends - starts)[block], rows[block]
        place = np.cumsum(lengths + 1) - (lengths + 1)
        joined = np.full(int((lengths + 1).sum()) + 8, ord(" "), dtype=np.uint8)
        step = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        joined[np.repeat(place, lengths) + step] = B.LOWER[texts.data[np.repeat(starts[block], lengths) + step]]
        data = joined.tobytes()
        hashes = (xxhash.xxh64_intdigest(data[a:b]) for a, b in zip(place.tolist(), (place + lengths).tolist()))
        keys = np.fromiter(hashes, dtype=np.uint64, count=len(place))
        n = min(TABLE_WORDS, len(lengths))
        pairs = np.flatnonzero(owner[:-1] == owner[1:])
        both = B.mix(B.mix(keys[pairs]) + keys[pairs + 1])
        yield ((data, np.concatenate([place[:n], place[pairs]]),
                np.concatenate([lengths[:n], lengths[pairs] + 1 + lengths[pairs + 1]]), np.concatenate([keys[:n], both])),
               np.concatenate([owner[:n], owner[pairs]]))


def _slot_buckets(data: bytes, starts: np.ndarray, lengths: np.ndarray, owners: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each slot's run; free slots get bucket 0."""
    out = np.zeros(len(owners), dtype=np.int64)
    taken = np.flatnonzero(owners >= 0)
    first = starts[owners[taken]]
    pieces = zip(first.tolist(), (first + lengths[owners[taken]]).tolist())
    out[taken] = np.fromiter((zlib.crc32(data[a:b]) % buckets for a, b in pieces), dtype=np.int64, count=len(taken))
    return out


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of the column ``text`` fall into each bucket.  Each task sends one figure a bucket."""
    B.ship_to_workers(__name__)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for some in B.texts_of(batch.column("text")):
                for runs, _ in _word_runs(some):
                    slots, owners = intern_runs(*runs)
                    times = np.bincount(slots, minlength=len(owners))
                    np.add.at(total, _slot_buckets(*runs[:3], owners, buckets), times)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = texts.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "bucket long, n long")
    out = np.zeros(buckets, dtype=np.int64)
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most one row a bucket
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much commoner each bucket is in the target, rounded down; one is added to every count."""
    s_all, t_all, n = float(corpus.sum()), float(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1.0) * (s_all + n) / ((s + 1.0) * (t_all + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` for every row of ``docs``."""
    B.ship_to_workers(__name__)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in B.texts_of(batch.column("text")):
                n_runs, total = np.zeros(len(some), dtype=np.int64), np.zeros(len(some), dtype=np.int64)
                for runs, rows in _word_runs(some):
                    slots, owners = intern_runs(*runs)
                    gained = gains[_slot_buckets(*runs[:3], owners, len(gains))][slots]
                    n_runs += np.bincount(rows, minlength=len(some))
                    np.add.at(total, rows, gained)
                mean = np.floor_divide(total, np.maximum(n_runs, 1))
                words = (n_runs + 1) // 2  # n words make 2n - 1 runs
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(some.first, len(some)), *map(pa.array, (words, n_runs, mean))],
                    ["doc_id", "n_words", "n_features", "weight"])

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(score, f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = 7,
             buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of each hundred documents with ``min_words`` words or more, likelier the more they resemble ``target``.

    ``docs``: ``doc_id``, ``text``; ``target``: ``text``; more columns are
    ignored.  Returns a row for each row of ``docs``: ``doc_id, n_words,
    n_features, weight, score, rank``.  ``rank`` counts the drawn documents
    from 1, highest score first, equal ones by id; it is null for all others.
    A null or empty text has no runs and weight 0.  Rows without an id share
    the noise of the empty id and come last among equal scores; rows that
    share an id are drawn each for itself.  The same seed draws the same rows.
    """
    corpus = bucket_counts(docs, buckets)
    weighed = weigh(docs, bucket_gains(corpus, bucket_counts(target, buckets)))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.left(F.sha2(name, 256), F.lit(8)), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / F.lit(4294967296.0)))).cast("long")
    long_enough = F.col("n_words") >= min_words
    order = [long_enough.desc(), F.desc("score"), F.asc_nulls_last("doc_id"), F.desc("weight"), F.desc("n_words")]
    scored = stored(weighed.withColumn("score", F.col("weight") + noise), "importance-scores")
    ranked = numbered(scored, order, "importance-order")
    drawn = percent * ranked.where(long_enough).count() // 100
    rank = F.when(long_enough & (F.col("position") < drawn), F.col("position") + 1)
    return ranked.select("doc_id", "n_words", "n_features", "weight", "score", rank.alias("rank"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its likeness to the benchmark texts, and its place in a draw of a quarter of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    target = read_table(spark, tables_dir, "benchmark").select("text")
    return resample(docs, target).select("doc_id", "n_features", "weight", "score", "rank")
