"""Binary payloads as text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(value: Column) -> Column:
    """Read a binary payload as UTF-8 text; invalid bytes become U+FFFD.

    A null payload stays null.  Repairing the text up front means every later
    step (parsing, hashing, writing) sees valid UTF-8.
    """
    return F.make_valid_utf8(value.cast("string"))
