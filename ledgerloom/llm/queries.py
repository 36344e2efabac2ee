"""The corpus operators applied to whole tables, each as (spark, tables_dir) -> DataFrame.

``tables_dir`` holds ``documents``, ``labels``, ``benchmark``, ``pages`` and
``embeddings`` as Parquet.  Where an operator's real output is large (token
ids, decoded text), these jobs return digests of it, so that two runs can be
compared row by row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import (bpe_automaton, class_lm, decontamination, hard_negatives, neighbours, pii, quality,
                            secret_scan, sharding, simhash, url_filter, vector_search, whitening)
from ledgerloom.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
GOOD = 0.7  # the least quality score of a text worth keeping

URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _remainder(id_col: str, divisor: int) -> Column:
    """A stable split of rows: the CRC-32 of the id as text, modulo ``divisor``."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % divisor


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and where it stands."""
    return decontamination.find_contaminated(_table(spark, tables_dir, "documents"),
                                             _table(spark, tables_dir, "benchmark"), "doc_id", "text")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return pii.span_digests(pii.with_personal_data(documents, "text"), "doc_id", "formal_spans", "all_spans")


def mixture_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt into 40 shards of equal row counts and equal mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    documents = _table(spark, tables_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    shards = sharding.interleave_shards(documents, "doc_id", "source", 40, carry=["size", "text_crc32"])
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the URL of every page."""
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"), url_filter.rules_table(spark, URL_RULES),
                                 "page_id", "url")


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under word frequencies and under the class model.

    Six sevenths of the documents are learned from; the others are held out.
    """
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = _remainder("doc_id", 7) == 2
    scores = class_lm.score_texts(documents, "doc_id", "text", ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
                         "score", "perplexity")


def found_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return secret_scan.secret_digests(secret_scan.with_secrets(documents, "text"), "doc_id", "secrets")


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return bpe_automaton.encode_documents(documents, "text", path, digests=True).drop("text")


def fit_document_quality(spark: SparkSession, documents: DataFrame, tables_dir: str) -> quality.QualityModel:
    """The quality model learned from three quarters of the labelled documents."""
    labels = _table(spark, tables_dir, "labels").filter(_remainder("doc_id", 4) != 2)
    return quality.fit_quality(documents, labels, "doc_id", "text", "quality")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is good text; a quarter of the labels is held out from learning."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_document_quality(spark, documents, tables_dir)
    return quality.score_quality(documents, "text", model).select(
        "doc_id", (_remainder("doc_id", 4) == 2).alias("held_out"), "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors with the greatest inner product for every twentieth vector."""
    vectors = _table(spark, tables_dir, "embeddings")
    return vector_search.top_k(vectors, "vec_id", "embedding", F.col("vec_id") % 20 == 0)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near duplicates it belongs to."""
    groups = simhash.near_duplicates(_table(spark, tables_dir, "documents"), "doc_id", "text")
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector, among vectors of other labels.

    A seventh of the vectors move to the next label first, as noise that the mining has to bear.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _table(spark, tables_dir, "embeddings").withColumn("label", moved)
    return hard_negatives.hard_negatives(vectors, "vec_id", "embedding", "label", F.col("vec_id") % 100 == 0)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About all of the 20 nearest vectors of every twentieth vector, by hashing."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbours.neighbours(vectors, "vec_id", "embedding", F.col("vec_id") % 20 == 0)


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector on the first four principal components, scaled to unit variance.

    ``deviation`` is null where it is too large for a long.
    """
    whitened = whitening.whiten(_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    return whitened.withColumn("deviation", F.col("deviation").try_cast("long"))
