"""Prepare a corpus for training, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``, so a lost
executor never costs more than the stage at hand.  All stages but the last
return the columns of ``documents``.

    spark-submit corpus_pipeline.py <tables_dir>
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import bpe_automaton, decontamination, pii, quality, simhash
from ledgerloom.llm.queries import GOOD, TOKENIZER_FILE, fit_document_quality
from ledgerloom.sinks.tables import materialize
from ledgerloom.sinks.workspace import run_dir
from ledgerloom.sources.tables import table_path


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = fit_document_quality(spark, docs, tables_dir)
    return quality.score_quality(docs, "text", model, "_score").filter(f"_score >= {GOOD}").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, "doc_id", "text", shingle_words=3, max_bits=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the evaluation benchmark."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, benchmark, "text")


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; ``n_chars`` follows the text."""
    return pii.mask_personal_data(docs, "text").withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add each text's token ids and the text ``decoded`` from them.

    The tokenizer file lies in the folder that TOKENIZER_DIR names.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return bpe_automaton.encode_documents(docs, "text", path, decoded_col="decoded")


STAGES = [
    ("quality", keep_good_text),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    out = run_dir(spark, "corpus_pipeline")
    for i, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, tables_dir), f"{out}/{i}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus pipeline").getOrCreate(), sys.argv[1]).show()
