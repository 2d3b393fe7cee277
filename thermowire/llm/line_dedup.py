"""Drop lines that an earlier document already holds.

Lines are compared by two 64-bit hashes of their trimmed lower-case text.
The hashes are sorted over the cluster by hash, document and position, so
that the first holder of a line heads its run; a line that many documents
share spans several sorted parts and never burdens one task.  What comes
back for each document is a bitmap of its lost lines, not text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowire.llm.tables import read_table, stored
from thermowire.llm.text import count_words, id_or_last, lower_ascii, strip_white

#: Shorter lines are never dropped.
MIN_CHARS = 10

#: Words that a document must have left once it lost lines.
MIN_WORDS = 50

_LINE_ORDER = ["hash", "check", "doc", "line"]


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text.cast("string"), F.lit("")), "\n", -1)


def lost_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Bitmaps of the lines that each document loses: ``doc, text_hash, lost``.

    ``lost`` maps a block of 64 lines to a long whose bit ``i`` stands for
    its line ``i``; blocks and documents that lose nothing are left out.
    """
    lines = docs.select(
        id_or_last(F.col("doc_id")).alias("doc"), F.xxhash64("text").alias("text_hash"),
        F.posexplode(_lines(F.col("text"))).alias("line", "content"),
    ).withColumn("key", strip_white("content")).where(F.length("key") >= min_chars)
    lines = lines.withColumn("key", lower_ascii(F.col("key"))).select(
        F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("check"), "doc", "line", "text_hash")
    ordered = lines.repartitionByRange(*_LINE_ORDER).sortWithinPartitions(*_LINE_ORDER)
    runs = stored(ordered.withColumn("part", F.spark_partition_id()), "line-runs")
    line = ["hash", "check"]
    # One row for each line and sorted part: a common line fills many parts, and stays spread over them in the join.
    parts = stored(runs.groupBy("part", *line).agg(F.min("doc").alias("first"), F.max("doc").alias("last")), "line-parts")
    shared = parts.groupBy(*line).agg(F.min("first").alias("first"), F.max("last").alias("last")).where(F.col("first") < F.col("last"))
    holders = parts.select("part", *line).join(shared.select(*line, "first"), line)
    bit = F.expr("shiftleft(1L, line % 64)")
    return (
        runs.join(holders, ["part", *line]).where(F.col("doc") > F.col("first"))
        .groupBy("doc", "text_hash", (F.col("line") / 64).cast("int").alias("block")).agg(F.bit_or(bit).alias("bits"))
        .groupBy("doc", "text_hash").agg(F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias("lost"))
    )


def dedup_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and any more columns) with repeated lines taken out of ``text``.

    A line of at least ``min_chars`` characters that stands in two documents
    or more stays only in the one with the smallest id, as often as it stands
    there.  Adds ``n_lines`` (before) and ``n_dropped``.  A null or empty text
    is one empty line and comes back empty; rows without an id come last and
    count as one document, as do rows that share an id.
    """
    own = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    lost = lost_lines(docs, min_chars)
    packed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in own]).alias("row"),
        id_or_last(F.col("doc_id")).alias("doc"), F.xxhash64("text").alias("text_hash"))
    joined = packed.join(lost, ["doc", "text_hash"], "left").withColumn("lines", _lines(F.col("row.text")))

    def stays(_: Column, i: Column) -> Column:
        bits = F.element_at("lost", (i / 64).cast("int"))
        return F.coalesce(F.getbit(bits, i % 64), F.lit(0)) == 0

    kept = F.when(F.col("lost").isNull(), F.col("lines")).otherwise(F.filter("lines", stays))
    joined = joined.withColumn("kept", kept)
    return joined.select(
        *[F.array_join("kept", "\n").alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in own],
        F.size("lines").cast("long").alias("n_lines"), (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What line dedup leaves of every document: line counts and the digest of the text that stays."""
    return dedup_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` without the lines that earlier documents hold; a document that is left with too few words goes."""
    out = dedup_lines(docs).withColumn("n_chars", F.length("text").cast("long"))
    return out.where((F.col("n_dropped") == 0) | (count_words(F.col("text")) >= MIN_WORDS)).select(*docs.columns)
