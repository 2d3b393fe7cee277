"""Storage layout of a reading: short column names and column families."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermowire.schema import PARSED_FAMILY, RAW_COLUMNS, RAW_FAMILY, SHORT_NAMES


def rename_columns(df: DataFrame, mapping: Mapping[str, str] = SHORT_NAMES) -> DataFrame:
    """Rename columns for storage (``deviceId -> de``, ``temperature -> te``, ...)."""
    return df.withColumnsRenamed(dict(mapping))


def split_families(df: DataFrame, key: str = "id", raw: Sequence[str] = RAW_COLUMNS) -> dict[str, DataFrame]:
    """Split columns into families sharing ``key``: ``raw`` columns go to ``r``, the rest to ``t``."""
    parsed = [c for c in df.columns if c != key and c not in raw]
    raw_cols = [c for c in df.columns if c in raw]
    return {
        PARSED_FAMILY: df.select(F.col(key), *parsed),
        RAW_FAMILY: df.select(F.col(key), *raw_cols),
    }
