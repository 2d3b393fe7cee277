"""Find benchmark passages in training documents with a positional inverted index.

The index stores the positions of every word that the phrases use, over all
documents.  Each phrase is looked up by its rarest words: their lists are
intersected after each position is moved back by the word's place in the
phrase.  What remains are places where the phrase can start; the documents'
own words confirm them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowire.llm.tables import read_table, stored
from thermowire.llm.text import folded, id_or_last, n_words_of, small_enough, split_words, words_of

#: Consecutive words that count as a copied passage.
WINDOW = 10
#: Rarest words of a phrase whose postings are intersected.
RAREST = 2


def phrases_of(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The distinct word windows of ``items`` (``item_id``, ``text``): ``phrase``, ``n_terms`` and ``items``.

    A text of fewer words than ``window`` is one phrase; one without words has none.
    """
    words = items.select(F.col("item_id").cast("string"), words_of(F.col("text").cast("string")).alias("words"))
    last = F.greatest(F.size("words") - window, F.lit(0))
    return (
        words.where(F.size("words") > 0)
        .select("item_id", "words", F.explode(F.sequence(F.lit(0), last)).alias("start"))
        .select("item_id", F.slice("words", F.col("start") + 1, F.lit(window)).alias("terms"))
        .groupBy(F.array_join("terms", " ").alias("phrase"), F.size("terms").alias("n_terms"))
        .agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    )


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings ``term, doc, position`` of the given ``terms`` (folded words) in all of ``docs``, stored for repeated use."""
    tokens = docs.select(
        id_or_last(F.col("doc_id")).alias("doc"), F.posexplode(split_words(folded(F.col("text")))).alias("position", "term"))
    return stored(tokens.join(small_enough(terms), "term").select("term", "doc", "position"), "postings")


def rarest_terms(postings: DataFrame, terms: DataFrame, n: int = RAREST) -> DataFrame:
    """For each phrase whose words all have postings, the ``n`` rarest: ``phrase, term, offset, rank, lists``."""
    counts = postings.groupBy("term").count()
    by_rarity = F.slice(F.array_sort(F.collect_list(F.struct("count", "term", "offset"))), 1, n)
    return (
        terms.join(counts, "term").groupBy("phrase", "n_terms").agg(by_rarity.alias("rarest"), F.count(F.lit(1)).alias("found"))
        .where(F.col("found") == F.col("n_terms"))
        .select("phrase", F.size("rarest").alias("lists"), F.posexplode("rarest").alias("rank", "r"))
        .select("phrase", "r.term", "r.offset", "rank", "lists")
    )


def phrase_starts(docs: DataFrame, phrases: DataFrame, rarest: int = RAREST) -> DataFrame:
    """Where a phrase can start, by its rarest words: ``phrase, doc, start``.

    Each of those words counts once for a start, also if rows of ``docs`` repeat.
    """
    terms = stored(phrases.select(
        "phrase", "n_terms", F.posexplode(F.split(folded(F.col("phrase")), " ")).alias("offset", "term")), "phrase-terms")
    postings = build_index(docs, terms.select("term").distinct())
    probes = stored(rarest_terms(postings, terms, rarest), "probes")
    start = F.col("position") - F.col("offset")
    return (
        postings.join(small_enough(probes), "term")
        .where(start >= 0).groupBy("phrase", "doc", start.alias("start"), "lists").agg(F.bit_or(F.expr("shiftleft(1L, rank)")).alias("met"))
        .where(F.bit_count("met") == F.col("lists")).select("phrase", "doc", "start")
    )


def near_each_other(docs: DataFrame, pairs: DataFrame, within: int) -> DataFrame:
    """Proximity matches: places where both words of a pair stand at most ``within`` words apart.

    ``pairs``: ``first``, ``second``, different folded words.  Returns
    ``first, second, doc, first_position, second_position``, in any order of
    the two words.  Only neighbouring stretches of a document are joined.
    """
    pairs = pairs.select("first", "second").distinct()
    postings = build_index(docs, pairs.select(F.explode(F.array("first", "second")).alias("term")).distinct())
    stretch = F.floor(F.col("position") / within)
    left = postings.join(pairs, postings["term"] == pairs["first"]).select(
        "first", "second", "doc", F.col("position").alias("first_position"),
        F.explode(F.array(stretch - 1, stretch, stretch + 1)).alias("stretch"))
    right = postings.select(
        F.col("term").alias("second"), "doc", F.col("position").alias("second_position"), stretch.alias("stretch"))
    apart = F.abs(F.col("first_position") - F.col("second_position"))
    return left.join(right, ["second", "doc", "stretch"]).where(apart <= within).select(
        "first", "second", "doc", "first_position", "second_position")


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add to ``docs`` which of its words stand in passages of ``items`` (``item_id``, ``text``).

    New columns: ``n_words``, ``n_hit`` (words inside any occurrence of a
    window of ``window`` item words; shorter items count whole) and ``items``
    (ids, as sorted strings, of the items with such windows; an item without
    an id counts for the hits only).  Texts that are null or without words
    have no hits.  Rows are told apart by id and text, so that repeated or
    missing ids change nothing.  Existing columns of these names are replaced.
    """
    own = [c for c in docs.columns if c not in ("n_words", "n_hit", "items")]
    number = F.xxhash64(F.col("doc_id"), F.col("text").cast("string"))
    texts = docs.select(number.alias("doc_id"), F.col("text").cast("string"))
    phrases = stored(phrases_of(items, window), "phrases")
    found = phrase_starts(texts, phrases).join(small_enough(phrases), "phrase").groupBy("doc").agg(
        F.collect_list(F.struct("start", "n_terms", "phrase", "items")).alias("found"))
    joined = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in own]).alias("row"), number.alias("doc"),
    ).join(found, "doc", "left").withColumn(
        "words", F.when(F.col("found").isNotNull(), words_of(F.col("row.text").cast("string"))))

    def confirmed(hit: Column) -> Column:
        return F.array_join(F.slice("words", hit["start"] + 1, hit["n_terms"]), " ") == hit["phrase"]

    joined = joined.withColumn("hits", F.when(F.col("found").isNotNull(), F.filter("found", confirmed)).otherwise(F.array()))
    places = F.flatten(F.transform("hits", lambda h: F.sequence(h["start"], h["start"] + h["n_terms"] - 1)))
    return joined.select(
        *[F.col("row").getField(c).alias(c) for c in own],
        n_words_of(F.col("row.text").cast("string")).alias("n_words"), F.size(F.array_distinct(places)).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.transform("hits", lambda h: h["items"])))).alias("items"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in passages of the benchmark items, and in which."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` without those that hold a benchmark passage."""
    found = find_passages(docs, read_table(spark, tables_dir, "benchmark").select("item_id", "text"))
    return found.where("n_hit = 0").select(*docs.columns)
