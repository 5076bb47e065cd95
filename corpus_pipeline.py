"""Corpus pipeline: quality filtering, language identification, near-deduplication and sequence packing.

Each stage takes the session, the previous stage's output and the data directory. Its result is written to Parquet
and read back, so losing an executor recomputes at most part of one stage. The filtering stages preserve their
input columns, regardless of column names, and empty input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessioncast.llm.language_id import fit_language_model, identify_languages
from sessioncast.llm.packing import pack_documents
from sessioncast.llm.quality import fit_compression_floors, evaluate_quality
from sessioncast.llm.queries import tokenizer_path
from sessioncast.llm.simhash import drop_near_duplicates
from sessioncast.runtime import resolve_output_folder
from sessioncast.sources.parquet import read_parquet, parquet_sink


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short, repetitive and incompressible texts. Duplicate rows get the same outcome."""
    return (
        evaluate_quality(_wrap_in_struct(docs), floors=fit_compression_floors(docs))
        .filter("kept")
        .select("document.*")
    )


def keep_clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop texts that are ambiguous or have no letters.

    Unlabelled documents are classified too. If no document is labelled, every text containing a letter is kept.
    """
    return (
        identify_languages(_wrap_in_struct(docs), fit_language_model(docs))
        .filter("accepted")
        .select("document.*")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate group. Texts with no words form a single group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return segments of 1,024-token sequences with token ids and a checksum. Null text yields only the EOS id."""
    return pack_documents(docs, tokenizer_path()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_clear_language),
    ("simhash_near_dedup", keep_one_per_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to a new subfolder of the shared folder."""
    output_dir = resolve_output_folder(spark, None)
    docs = read_parquet(spark, f"{sf_dir}/documents.parquet", spread_by="doc_id")
    for name, stage in STAGES:
        docs = parquet_sink(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Nest each row in a struct alongside its text to avoid name collisions with columns an operator adds."""
    return docs.select(F.struct("*").alias("document"), "text")
