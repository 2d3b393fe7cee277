"""Turn raw documents into a training mix: quality, repeated lines, near duplicates, benchmark passages, source weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermowire.llm.decontamination import drop_contaminated
from thermowire.llm.line_dedup import drop_repeated_lines
from thermowire.llm.mixing import draw_mix
from thermowire.llm.near_duplicates import drop_near_duplicates
from thermowire.llm.quality import drop_poor_documents
from thermowire.llm.tables import read_table, stored

#: Name and function of each stage; a stage takes the session, the documents that the stage before kept, and the tables folder.
STAGES = [
    ("quality rules", drop_poor_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", draw_mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix of the documents in ``tables_dir``: their columns, and ``copy`` to number repeats."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
