"""Parse statement files as they land in a folder, keeping a statement table current.

The file source's checkpoint records which files were processed, so a
restart resumes with the next unseen file.  Each micro-batch appends its
parsed rows under its batch id (a replay overwrites the same rows) and
records malformed files in their own table instead of failing the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.statements import statement_rows
from ledgerloom.schemas import STATEMENT_FILES
from ledgerloom.sources.statements import BINARY_FILE_SCHEMA, as_statement_files, parse_envelopes
from ledgerloom.streaming.journal import _drain


def statement_file_stream(spark: SparkSession, drop_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Statement files already in the statement_files layout (Parquet) arriving in ``drop_dir``."""
    return (spark.readStream.schema(STATEMENT_FILES).option("maxFilesPerTrigger", files_per_batch)
            .parquet(drop_dir))


def statement_xml_stream(spark: SparkSession, drop_dir: str, files_per_batch: int = 10_000,
                         glob: str = "*.xml") -> DataFrame:
    """Raw XML statement files landing anywhere under ``drop_dir``, in the statement_files layout.

    Statements are small and every batch has fixed costs, so a batch takes up to ``files_per_batch`` of them.
    """
    raw = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", glob)
           .option("recursiveFileLookup", "true").option("maxFilesPerTrigger", files_per_batch).load(drop_dir))
    return as_statement_files(raw, drop_dir)


def ingest_statements(files: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Append parsed rows to ``out_dir/rows`` and malformed files to ``out_dir/malformed``."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        bad = parse_envelopes(batch).filter(F.col("is_corrupt")).select(
            "path", "modified_at", F.lit("not well-formed XML").alias("reason"))
        bad.write.mode("overwrite").parquet(f"{out_dir}/malformed/batch={int(batch_id)}")
        statement_rows(batch).write.mode("overwrite").parquet(f"{out_dir}/rows/batch={int(batch_id)}")
        batch.unpersist()

    _drain(files.writeStream.foreachBatch(on_batch), checkpoint)


def ingested_statement_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/rows").drop("batch")
