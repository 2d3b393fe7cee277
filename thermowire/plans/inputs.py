"""Reading the input tables of a tables folder with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from thermowire.schema import BACKFILL_SCHEMA, CELLS_SCHEMA, SEND_OUTCOMES_SCHEMA, TOPIC_SCHEMA
from thermowire.sources.topic import read_topic
from thermowire.sources.workspace import path_exists


def _file_stream(spark: SparkSession, tables_dir: str, name: str, schema: StructType) -> DataFrame:
    """A file stream over the table ``name``, be it one file or a folder of part files.

    A stream source takes folders or patterns, so the name is given as a
    pattern that only it matches.
    """
    path = f"{tables_dir.rstrip('/')}/{name}"
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no table at {path}")
    return spark.readStream.schema(schema).parquet(f"{path[:-1]}[{path[-1]}]")


def messages_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/messages.parquet"


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records exported as Parquet with the Kafka source's columns."""
    return read_topic(spark, messages_path(tables_dir))


def messages_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same topic records as an unbounded file stream."""
    return _file_stream(spark, tables_dir, "messages.parquet", TOPIC_SCHEMA)


def backfill_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/backfill_readings.parquet"


def backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(BACKFILL_SCHEMA).parquet(backfill_path(tables_dir))


def backfill_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _file_stream(spark, tables_dir, "backfill_readings.parquet", BACKFILL_SCHEMA)


def store_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(CELLS_SCHEMA).parquet(f"{tables_dir.rstrip('/')}/store_cells.parquet")


def outcomes_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/send_outcomes.parquet"


def send_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(SEND_OUTCOMES_SCHEMA).parquet(outcomes_path(tables_dir))


def send_outcomes_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _file_stream(spark, tables_dir, "send_outcomes.parquet", SEND_OUTCOMES_SCHEMA)
