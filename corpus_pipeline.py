"""From raw documents to packed training sequences, one written table per stage.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written and read back as the next stage's ``docs``.  All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseaudit.llm import stages
from caseaudit.llm.common import stage
from caseaudit.sources.files import remove_own_folder

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("line dedup", stages.drop_repeated_lines),
    ("near-duplicates", stages.drop_near_duplicates),
    ("benchmark decontamination", stages.drop_benchmark_leaks),
    ("best-fit packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's ``documents``; returns the packed pieces.

    Each stage's table goes once the next one is written.
    """
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for name, step in STAGES:
        docs, path = stage(step(spark, docs, sf_dir), name.replace(" ", "-"))
        if before:
            remove_own_folder(spark, before)
        before = path
    return docs
