"""Deterministic row keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_key(device: Column, time_text: Column, sep: str = "_") -> Column:
    """Upper-case hex MD5 of the UTF-8 bytes of ``device + sep + time_text``.

    ``concat`` (not ``concat_ws``) keeps the key null when either part is
    null, so incomplete readings can never share a key with real ones.
    """
    return F.upper(F.md5(F.concat(device, F.lit(sep), time_text)))
