"""Column expressions on text that the corpus operations share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermowire.llm.bytehash import WHITE

#: Largest lookup table that is sent to every executor, in bytes of its rows.
BROADCAST_BYTES = 32_000_000

#: Rows without an id are told apart from the others by the largest id.
NO_ID = (1 << 63) - 1


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, every other character as it is."""
    ascii_only = F.length(text) == F.octet_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


#: ASCII characters that no word holds.
_BETWEEN_WORDS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def split_words(text: Column) -> Column:
    """The runs of letters, digits and non-ASCII characters of ``text``; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{_BETWEEN_WORDS}]+"), "")


def words_of(text: Column) -> Column:
    """The words of ``text`` with A-Z in lower case."""
    return split_words(lower_ascii(text))


def n_words_of(text: Column) -> Column:
    """How many words :func:`words_of` finds, without making them."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(f"[^{_BETWEEN_WORDS}]+")).cast("long")


def folded(text: Column) -> Column:
    """``text`` in lower case, also beyond ASCII, so that each word folds alike wherever it stands.

    Faster than :func:`lower_ascii` on whole texts; words that are equal there are equal here.
    """
    return F.lower(F.replace(text, F.lit("\u03a3"), F.lit("\u03c3")))  # else a last sigma has a form of its own


def count_words(text: Column) -> Column:
    """Number of runs without white space; null has none."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def strip_white(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE))


def id_or_last(doc_id: Column) -> Column:
    return F.coalesce(doc_id.cast("long"), F.lit(NO_ID))


def small_enough(table: DataFrame) -> DataFrame:
    """``table``, marked for broadcast if its rows take at most :data:`BROADCAST_BYTES`; else for a plain join."""
    columns = [F.coalesce(F.length(F.col(c).cast("string")), F.lit(0)) + 16 for c in table.columns]
    size = table.select(F.sum(sum(columns[1:], columns[0])).alias("bytes")).first()["bytes"] or 0
    return F.broadcast(table) if size <= BROADCAST_BYTES else table
