"""Mix sources to target weights by pivotal rounding.

Each document should be taken ``target / size`` times, where both belong to
its source.  The whole part is certain; for the fraction, documents are
paired, and words move from one to the other in a random direction until
one of them is taken or left out for good.  The other goes on to the next
pair.  Words move without loss, so a source ends within one document of its
target.  The pairs are dealt over many small blocks, and what is left of
each block meets in blocks of the next level: a tree of a few levels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from thermowire.llm.tables import read_table, stored
from thermowire.llm.text import count_words, small_enough

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: No source, and so no document, is taken more often than this.
MOST_COPIES = 3
#: Documents that meet in one block, on average.
BLOCK = 128

_UNIT = "struct<draw: long, row: long, words: double, mass: double>"


def _ranked(sources: DataFrame) -> DataFrame:
    """``sources`` with ``rank``, from 0, in code-point order of ``source``."""
    part = F.spark_partition_id()
    ordered = stored(
        sources.repartitionByRange("source").sortWithinPartitions("source").select(
            "*", part.alias("part"), (F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)).alias("place")),
        "sources")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ordered.groupBy("part").agg(F.count(F.lit(1)).alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return ordered.join(offsets, "part").select(*sources.columns, (F.col("offset") + F.col("place")).alias("rank"))


def source_targets(sources: DataFrame, weights: Sequence[int] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """Add ``target`` to ``sources`` (``source``, ``source_size``): words to take of each.

    The targets share the sum of all sizes by weight.  None exceeds ``most``
    times its source's size; what is cut off goes to the others by weight.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = stored(_ranked(sources).withColumn("weight", F.element_at(cycle, (F.col("rank") % len(weights) + 1).cast("int"))),
                    "source-weights")
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    cap, level, capped = most * F.col("source_size"), 0.0, -1
    while True:
        full = F.col("weight") * level > cap
        got = ranked.agg(
            F.count_if(full).alias("capped"), F.sum(F.when(full, cap)).alias("caps"),
            F.sum(F.when(~full, F.col("weight"))).alias("weights")).first()
        if got["capped"] == capped or not got["weights"]:
            break
        capped, level = got["capped"], (total - (got["caps"] or 0.0)) / got["weights"]
    return ranked.select("source", "source_size", F.least(F.col("weight") * level, cap).alias("target"))


def _duel(state: Column, unit: Column) -> Column:
    """Let the unit that is still open meet the next one; one of them is settled."""
    a, b = state["open"], unit
    both = a["mass"] + b["mass"]
    to_a = F.least(a["words"] - a["mass"], b["mass"])
    to_b = F.least(a["mass"], b["words"] - b["mass"])
    chance = (F.pmod(F.xxhash64(a["draw"], b["draw"]), F.lit(1 << 52)) + 0.5) / float(1 << 52)

    def settled(winner: Column, loser: Column) -> Column:
        full = both >= winner["words"]
        left = F.when(full, loser).otherwise(winner)
        mass = F.when(full, both - winner["words"]).otherwise(both)
        return F.struct(
            F.struct(left["draw"].alias("draw"), left["row"].alias("row"), left["words"].alias("words"), mass.alias("mass")).alias("open"),
            F.when(full, F.concat(state["taken"], F.array(winner["row"]))).otherwise(state["taken"]).alias("taken"))

    start = F.struct(b.alias("open"), state["taken"].alias("taken"))
    return F.when(a.isNull(), start).when(chance * (to_a + to_b) < to_b, settled(a, b)).otherwise(settled(b, a))


def round_fractions(units: DataFrame, block: int = BLOCK) -> DataFrame:
    """Choose units at random so that each group's words come out as its mass.

    ``units``: ``source``, ``row`` (unique), ``draw`` (a random long that
    belongs to the unit), ``words`` above 0 and ``mass``, the words expected
    of the unit.  Returns the chosen ``row``s.
    """
    chosen: DataFrame | None = None
    level = 0
    while True:
        counts = stored(units.groupBy("source").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks")), "blocks")
        most = counts.agg(F.max("blocks")).first()[0] or 0
        state = F.struct(F.lit(None).cast(_UNIT).alias("open"), F.array().cast("array<long>").alias("taken"))
        met = stored(
            units.join(small_enough(counts), "source").select(
                "source", F.pmod(F.xxhash64("draw", F.lit(level)), "blocks").alias("block"),
                F.struct("draw", "row", "words", "mass").alias("unit"))
            .groupBy("source", "block").agg(F.array_sort(F.collect_list("unit")).alias("units"))
            .select("source", F.aggregate("units", state, _duel).alias("end")), "rounding")
        taken = met.select(F.explode("end.taken").alias("row"))
        chosen = taken if chosen is None else chosen.unionByName(taken)
        units = met.select("source", "end.open.*")
        level += 1
        if most <= 1:
            break
    last = (F.pmod(F.xxhash64("draw", F.lit(level)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return chosen.unionByName(units.where(last * F.col("words") < F.col("mass")).select("row"))


def mix_sources(docs: DataFrame, weights: Sequence[int] = WEIGHTS, most: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """How often to take each row of ``docs`` (``doc_id``, ``text``, ``source``; more columns are ignored).

    Returns a row for each: ``doc_id, text_hash, size, source_size, target,
    copies, taken``.  Rows without a source form a source of their own, the
    last one.  A null or empty text has no words, and is taken 0 times.  The
    draw depends on ``seed``, ids and texts alone, so reruns agree.
    """
    rows = stored(docs.select(
        F.col("doc_id"), F.xxhash64("text").alias("text_hash"),
        F.coalesce(F.concat(F.lit("1"), F.col("source").cast("string")), F.lit("2")).alias("source"),  # null comes last
        count_words(F.col("text")).alias("size"), F.monotonically_increasing_id().alias("row")), "sizes")
    sources = stored(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most), "targets")
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(0.0)
    wanted = rows.join(small_enough(sources), "source").select(
        "doc_id", "text_hash", "row", "source", "size", "source_size", "target",
        F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("fraction"))
    chosen = round_fractions(wanted.where((F.col("size") > 0) & (F.col("fraction") > 0)).select(
        "source", "row", F.xxhash64(F.lit(seed), "doc_id", "text_hash").alias("draw"),
        F.col("size").cast("double").alias("words"), (F.col("size") * F.col("fraction")).alias("mass")))
    copies = F.when(F.col("size") == 0, 0).otherwise(F.col("whole") + F.coalesce(F.col("extra"), F.lit(0)))
    return wanted.join(chosen.withColumn("extra", F.lit(1)), "row", "left").select(
        "doc_id", "text_hash", "size", "source_size", "target",
        copies.cast("int").alias("copies"), (copies * F.col("size")).cast("long").alias("taken"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of the sources by weight takes of every document."""
    return mix_sources(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def draw_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, numbered by ``copy``."""
    taken = mix_sources(docs).where("copies > 0").groupBy("doc_id", "text_hash").agg(F.max("copies").alias("copies"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    own = docs.select(row.alias("row"), F.col("doc_id"), F.xxhash64("text").alias("text_hash"))
    same = own["doc_id"].eqNullSafe(taken["doc_id"]) & (own["text_hash"] == taken["text_hash"])
    return own.join(taken, same).select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("n")).select(
        *[F.col("row").getField(c).alias(c) for c in docs.columns if c != "copy"], F.col("n").alias("copy"))
