"""Near duplicates: texts whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Candidates share a band of MinHash values.  Texts with equal shingle sets
are one class from the start.  In each bucket every text is first compared
with one hub, which links most near copies with few comparisons.  Where a
bucket still holds texts that are not connected, all their pairs are
compared in blocks of bounded size, so that no class is split.  Links are
counted afterwards, over all pairs of each class.  Comparisons always use
the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowire.llm import bytehash as B
from thermowire.llm.tables import read_table, stored
from thermowire.llm.text import id_or_last, small_enough, strip_white

SHINGLE = 5
SIMILARITY = 0.8
#: Share of the pairs at exactly the similarity bound that must meet in a bucket; more similar pairs meet more often.
RECALL = 0.9999
#: Most MinHash values for each text.
MOST_HASHES = 128
#: Texts on each side of a block of comparisons, on average.
BLOCK = 200
#: ... and when the links of a class are counted.
CLASS_BLOCK = 500


def bands_for(similarity: float = SIMILARITY, recall: float = RECALL, most: int = MOST_HASHES) -> tuple[int, int]:
    """Number of bands and rows that reach ``recall`` with the longest bands ``most`` values allow."""
    fitting = [(1, most)]
    for rows in range(1, most + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if bands * rows > most:
            break
        fitting.append((bands, rows))
    return fitting[-1]


def _shingles(texts: B.Texts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes and their rows, in order of both; a text of fewer words is one shingle."""
    starts, ends, rows = texts.spans(B.NOT_WHITE)
    words = B.PrefixHash(B.PrefixHash.of_bytes(B.LOWER[texts.data]).of(starts, ends))
    runs = words.of_length(n)
    whole = np.flatnonzero(rows[: len(runs)] == rows[len(rows) - len(runs):])
    counts = np.bincount(rows, minlength=len(texts))
    last = np.cumsum(counts)
    short = np.flatnonzero((counts > 0) & (counts < n))
    hashes = np.concatenate([runs[whole], words.of((last - counts)[short], last[short])])
    rows = np.concatenate([rows[whole], short])
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], rows[new]


def _set_hashes(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """A hash of each set of shingles; ``begins``: where the sets start in ``hashes``."""
    n = np.diff(np.r_[begins, len(hashes)])
    return B.mix(np.add.reduceat(B.mix(hashes), begins) + n.astype(np.uint64))


def _sketcher(shingle: int, bands: int, length: int):
    draws = B.mix(np.arange(1, 2 * bands * length + 1, dtype=np.uint64))
    factors, shifts = draws[0::2] | np.uint64(1), draws[1::2]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in B.texts_of(batch.column("text")):
                hashes, rows = _shingles(texts, shingle)
                if not len(rows):
                    continue
                begins = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
                whole = _set_hashes(hashes, begins)
                out = np.empty((len(begins), bands), dtype=np.uint64)
                for band in range(bands):
                    key = np.full(len(begins), band + 1, dtype=np.uint64)
                    for k in range(band * length, (band + 1) * length):
                        key = B.mix(key + np.minimum.reduceat(hashes * factors[k] + shifts[k], begins))
                    out[:, band] = key
                ids = batch.column("doc").take(pa.array(texts.first + rows[begins]))
                keys = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(begins) + 1, dtype=np.int32) * bands), pa.array(out.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays([ids, pa.array(whole.view(np.int64)), keys], ["doc", "shingles", "keys"])

    return sketch


def _set_maker(shingle: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in B.texts_of(batch.column("text")):
                hashes, rows = _shingles(texts, shingle)
                if not len(rows):
                    continue
                short = (hashes >> np.uint64(32)).astype(np.uint32)
                begins = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
                found = [short[a:b].tobytes() for a, b in zip(begins, [*begins[1:], len(rows)])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").take(pa.array(texts.first + rows[begins])),
                     pa.array(_set_hashes(hashes, begins).view(np.int64)), pa.array(found, pa.binary())],
                    ["doc", "shingles", "grams"])

    return sets


def _alike(similarity: float):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The pairs whose sets of shingle hashes are similar enough."""
        for batch in batches:
            flags = []
            for x, y in zip(batch.column("grams_a").to_pylist(), batch.column("grams_b").to_pylist()):
                x, y = np.frombuffer(x, dtype=np.uint32), np.frombuffer(y, dtype=np.uint32)
                common = len(np.intersect1d(x, y))
                flags.append(common >= similarity * (len(x) + len(y) - common) - 1e-6)
            yield batch.filter(pa.array(flags, pa.bool_())).select(["a", "b"])

    return keep


def _all_pairs(grams: pd.Series, similarity: float) -> np.ndarray:
    """For each two of the sets of shingle hashes, whether they are similar enough."""
    sets = [np.frombuffer(g, dtype=np.uint32) for g in grams]
    sizes = np.array([len(s) for s in sets])
    every, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(every, return_inverse=True, return_counts=True)
    shared = times > 1
    keep = shared[column]
    column, owner = (np.cumsum(shared) - 1)[column[keep]], owner[keep]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    n = int(shared.sum())
    for low in range(0, n, 4096):
        width = min(4096, n - low)
        a, b = np.searchsorted(column, [low, low + width])
        holds = np.zeros((len(sets), width), dtype=np.float32)
        holds[owner[a:b], column[a:b] - low] = 1
        common += holds @ holds.T
    return common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-6


def _link_block(similarity: float):
    def link(block: pd.DataFrame) -> pd.DataFrame:
        """Links between members of different groups: one for each two groups is enough."""
        alike = _all_pairs(block["grams"], similarity)
        group, doc = block["group"].to_numpy(), block["doc"].to_numpy()
        i, j = np.nonzero(np.triu(alike, 1) & (group[:, None] != group[None, :]))
        found = pd.DataFrame({"a": doc[i], "b": doc[j], "low": np.minimum(group[i], group[j]), "high": np.maximum(group[i], group[j])})
        return found.drop_duplicates(["low", "high"])[["a", "b"]]

    return link


def _link_counter(similarity: float):
    def count(block: pd.DataFrame) -> pd.DataFrame:
        """How many others each text of a block is linked to; between two parts of a class, only those of the other part."""
        alike = _all_pairs(block["grams"], similarity)
        np.fill_diagonal(alike, False)
        if block["across"].iloc[0]:
            part = block["part"].to_numpy()
            alike &= part[:, None] != part[None, :]
        return pd.DataFrame({"shingles": block["shingles"], "links": alike.sum(axis=1)})

    return count


def connected(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (``a``, ``b``): ``doc`` and ``group``, the smallest id it is connected to.

    Each step takes the smallest group among a node's neighbours, then the
    group of that group, so that even long chains close in few steps.
    """
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    groups = stored(both.groupBy(F.col("a").alias("doc")).agg(F.min("b").alias("b")).select("doc", F.least("doc", "b").alias("group")), "groups")
    while True:
        near = both.join(groups, both["b"] == groups["doc"]).groupBy("a").agg(F.min("group").alias("near"))
        hooked = groups.join(near, groups["doc"] == near["a"]).select("doc", "group", F.least("group", "near").alias("next"))
        up = groups.select(F.col("doc").alias("next"), F.col("group").alias("top"))
        after = stored(hooked.join(up, "next").select("doc", F.least("next", "top").alias("next"), F.col("group").alias("before")), "groups")
        moved = after.where(F.col("next") != F.col("before")).limit(1).count()
        groups = after.select("doc", F.col("next").alias("group"))
        if not moved:
            return groups


def _buckets(keys: DataFrame) -> DataFrame:
    """``band``, ``key`` and ``doc`` of each band, with the bucket's ``hub`` and ``members``, where more than one text is in it."""
    entries = keys.select("doc", F.posexplode("keys").alias("band", "key"))
    heads = entries.groupBy("band", "key").agg(F.min("doc").alias("hub"), F.count(F.lit(1)).alias("members"))
    return entries.join(heads.where("members > 1"), ["band", "key"])


def _cells(members: Column, by: str = "doc", block: int = BLOCK) -> tuple[Column, Column]:
    """The part of a bucket or class that a member belongs to, and its blocks: its own part against every part."""
    parts = F.ceil(members / F.lit(block)).cast("int")
    own = F.pmod(F.xxhash64(by), parts).cast("int")
    return own, F.explode(F.transform(F.sequence(F.lit(0), parts - 1), lambda p: F.struct(
        F.least(p, own).alias("low"), F.greatest(p, own).alias("high"))))


def _count_links(texts: DataFrame, grams: DataFrame, similarity: float) -> DataFrame:
    """``shingles, links`` of the ``texts`` (``shingles, first, group``) that are linked to others.

    Links join members of one group only, so all pairs of each group are
    compared, in blocks that share the work of a large one.
    """
    sizes = stored(texts.groupBy("group").agg(F.count(F.lit(1)).alias("members")), "class-sizes")
    pairs = texts.join(small_enough(sizes.where("members = 2").select("group")), "group", "left_semi").select("shingles", F.lit(1).cast("long").alias("links"))
    part, cells = _cells(F.col("members"), "shingles", CLASS_BLOCK)
    larger = texts.join(small_enough(sizes.where("members > 2")), "group").select("group", "shingles", F.col("first").alias("doc"), part.alias("part"), "members")
    blocks = larger.join(grams, ["doc", "shingles"]).select("group", "shingles", "part", "grams", cells.alias("cell"))
    counted = blocks.withColumn("across", F.col("cell.low") < F.col("cell.high")).groupBy("group", "cell").applyInPandas(
        _link_counter(similarity), "shingles long, links long")
    return pairs.unionByName(counted.groupBy("shingles").agg(F.sum("links").alias("links")))


def group_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, shingle: int = SHINGLE, recall: float = RECALL,
                          count_links: bool = True) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``; more columns are ignored) by near duplicates.

    Returns ``doc_id, class_id, n_links``, once for each distinct id:
    ``class_id`` is the smallest id among the documents it is connected to
    by links of at least ``similarity``; ``n_links`` counts the other documents
    with the same shingles and all different texts (copies count once) that
    are similar enough; without ``count_links`` it is left out.  Words are compared regardless of case and
    spacing.  A null text or one without words is alone in its class.  Rows
    that share an id count as one document, linked by any of its texts.
    """
    B.ship_to_workers(__name__)
    texts = docs.select(id_or_last(F.col("doc_id")).alias("doc"), F.col("text").cast("string"))
    sketches = stored(texts.mapInArrow(
        _sketcher(shingle, *bands_for(similarity, recall)), "doc long, shingles long, keys array<long>"), "sketches")
    copies = stored(sketches.groupBy("shingles").agg(
        F.min("doc").alias("first"), F.count(F.lit(1)).alias("copies"), F.min_by("keys", "doc").alias("keys")), "copies")
    buckets = stored(_buckets(copies.select(F.col("first").alias("doc"), "keys")), "buckets")
    involved = stored(buckets.select("doc").distinct(), "involved")
    grams = stored(
        texts.join(small_enough(involved), "doc", "left_semi").mapInArrow(_set_maker(shingle), "doc long, shingles long, grams binary")
        .groupBy("doc", "shingles").agg(F.first("grams").alias("grams")), "grams")

    def compared(pairs: DataFrame) -> DataFrame:
        a, b = (grams.select(F.col("doc").alias(side), F.col("grams").alias(f"grams_{side}")) for side in "ab")
        return pairs.join(a, "a").join(b, "b").mapInArrow(_alike(similarity), "a long, b long")

    hubs = buckets.where("doc != hub").select(F.col("doc").alias("a"), F.col("hub").alias("b")).distinct()
    links = stored(compared(hubs), "hub-links")
    groups = connected(links)

    placed = buckets.where("members > 2").join(groups, "doc", "left").withColumn("group", F.coalesce("group", "doc"))
    open_buckets = placed.groupBy("band", "key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    _, cells = _cells(F.col("members"))
    blocks = placed.join(open_buckets.select("band", "key"), ["band", "key"]).select("band", "key", "doc", "group", cells.alias("cell"))
    more = stored(
        blocks.join(grams, "doc").groupBy("band", "key", "cell").applyInPandas(_link_block(similarity), "a long, b long").distinct(),
        "block-links")
    if not more.isEmpty():
        groups = connected(links.unionByName(more))

    classes = copies.drop("keys").join(groups.withColumnRenamed("doc", "first"), "first", "left")
    links_of = F.lit(0)
    if count_links:
        classes = classes.join(_count_links(classes.where("group is not null").select("shingles", "first", "group"), grams, similarity), "shingles", "left")
        links_of = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    classes = classes.select("shingles", F.coalesce("group", "first").alias("class"), links_of.alias("n_links"))
    found = sketches.select("doc", "shingles").join(classes, "shingles").groupBy("doc").agg(
        F.min("class").alias("class"), F.max("n_links").alias("n_links"))
    ids = docs.select("doc_id").distinct().withColumn("doc", id_or_last(F.col("doc_id")))
    out = ids.join(found, "doc", "left").select(
        "doc_id", F.coalesce("class", "doc").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
    return out if count_links else out.drop("n_links")


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return group_near_duplicates(read_table(spark, tables_dir, "documents"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` with one row of each near-duplicate class: the one with the smallest id.

    Rows are told apart by their texts, so ids may repeat or be missing; rows
    without an id come last.  Texts without words are no duplicates of each
    other, unless they share an id too.
    """
    text, doc = F.col("text").cast("string"), id_or_last(F.col("doc_id"))
    number = F.xxhash64(text)
    rows = stored(docs.groupBy(doc.alias("doc"), number.alias("number")).agg(
        F.count(F.lit(1)).alias("times"), F.max(F.length(strip_white(F.coalesce(text, F.lit("")))) == 0).alias("blank")), "rows")
    holders = rows.groupBy("number").agg(F.min("doc").alias("doc"))
    # One row for each text is enough to compare it with others.
    single = docs.select(doc.alias("doc"), number.alias("number"), text.alias("text")).join(holders, ["doc", "number"], "left_semi")
    classes = group_near_duplicates(single.select(F.col("number").alias("doc_id"), "text"), count_links=False)
    worded = holders.join(classes, holders["number"] == classes["doc_id"]).groupBy("class_id").agg(
        F.min(F.struct("doc", "number")).alias("first")).select("first.*")
    kept = stored(rows.join(worded.withColumn("first", F.lit(True)), ["doc", "number"], "left").where(
        F.col("blank") | F.col("first").isNotNull()).select("doc", "number", "times"), "kept-rows")

    def rows_in(some: DataFrame) -> DataFrame:
        return docs.join(some, (doc == some["doc"]) & (number == some["number"]), "left_semi").select(*docs.columns)

    # Only rows that repeat as a whole are gathered to leave one of them.
    repeated = rows_in(kept.where("times > 1")).groupBy(doc.alias("doc"), number.alias("number")).agg(
        F.first(F.struct(*[F.col(f"`{c}`") for c in docs.columns])).alias("row")).select("row.*")
    return rows_in(kept.where("times = 1")).unionByName(repeated)
