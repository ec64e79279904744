"""The corpus pipeline: documents in, tokenised training documents out.

Each stage reads everything that the stage before it kept, and its own output
is written as Parquet before the next one starts, so a lost executor never
costs more than the stage that runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnlytics.llm.byte_bpe import tokenise_stage
from learnlytics.llm.fm_index import decontamination_stage
from learnlytics.llm.near_duplicates import near_dedup_stage
from learnlytics.llm.quality_votes import quality_stage
from learnlytics.llm.repeated_passages import passage_stage
from learnlytics.session import fresh_dir

STAGES = [
    ("quality classifier", quality_stage),
    ("near duplicates", near_dedup_stage),
    ("repeated passages", passage_stage),
    ("benchmark decontamination", decontamination_stage),
    ("byte-level BPE", tokenise_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage in turn to the documents below ``sf_dir``."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
