"""Jobs that run each corpus operator on the tables in a data directory, with production settings.

Large outputs such as token ids are reported as checksums, so that runs are easy to compare. Vocabulary files are
read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessioncast.llm import bpe
from sessioncast.llm.embedding_dedup import embedding_groups
from sessioncast.llm.language_id import fit_language_model, identify_languages
from sessioncast.llm.packing import pack_documents
from sessioncast.llm.quality import fit_compression_floors, evaluate_quality
from sessioncast.llm.sharding import assign_shards
from sessioncast.llm.simhash import simhash_groups
from sessioncast.llm.token_store import read_token_store, write_token_store
from sessioncast.llm.url_filter import Rule, filter_urls
from sessioncast.llm.words import ID
from sessioncast.operators.joins import lookup
from sessioncast.runtime import resolve_output_folder
from sessioncast.sources.parquet import read_parquet

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"
SHARDS = 40
URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings at a cosine similarity threshold of 0.9, and mark one per group as kept."""
    return embedding_groups(_read_table(spark, data_dir, "embeddings"), threshold=0.9)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into sequences of 1,024 tokens, and return the position of each piece."""
    pieces = pack_documents(
        _read_table(spark, data_dir, "documents"),
        tokenizer_path(tokenizer_dir),
        window=1024,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents' token ids to the ``tokens`` store, then read it back and summarize each document."""
    store_dir = f"{resolve_output_folder(spark, output_dir)}/tokens"
    write_token_store(
        _read_table(spark, data_dir, "documents"),
        store_dir,
        tokenizer_path(tokenizer_dir),
    )
    return read_token_store(spark, store_dir).select(
        "doc_id", "start", _n_tokens(), F.crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its URL.

    Pages are joined to labels on the ``doc_id`` parsed from the leading digits of the last path segment. A page is
    unwanted if that document is toxic or of low quality, and unlabelled if there is no match.
    """
    doc_id = F.regexp_extract(
        "url", r"^[^?#]*://[^?#]*/([0-9]+)[^/?#]*/?([?#]|\z)", 1
    ).try_cast("long")
    pages = _read_table(spark, data_dir, "pages").select(
        "page_id", "url", doc_id.alias("doc_id")
    )
    unwanted = F.expr("bool_or(quality = 0 OR toxic = 1) AS unwanted")
    labelled = lookup(
        pages,
        _read_table(spark, data_dir, "labels").groupBy("doc_id").agg(unwanted),
        ["doc_id"],
    )
    return filter_urls(labelled, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints of three-word shingles are within Hamming distance 2."""
    groups = simhash_groups(
        _read_repartitioned_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third are ``held_out`` from training to measure accuracy."""
    held_out = F.expr("crc32(string(doc_id)) % 3 <=> 1")
    model = fit_language_model(
        _read_table(spark, data_dir, "documents").filter(~held_out)
    )
    predicted = identify_languages(
        _read_repartitioned_documents(spark, data_dir), model
    )
    return predicted.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against others of similar size, returning metrics, ``kept`` and any rejection reason."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    compression_cols = "compression_ratio", "odd_chunk_share", "band_failed"
    floors = fit_compression_floors(_read_table(spark, data_dir, "documents"))
    evaluated = evaluate_quality(
        _read_repartitioned_documents(spark, data_dir), floors=floors
    )
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "reason", *compression_cols
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded bytes."""
    result = bpe.round_trip(
        _read_repartitioned_documents(spark, data_dir),
        tokenizer_path(tokenizer_dir, RANK_FILE),
    )
    digests = F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return result.select("doc_id", _n_tokens(), *digests)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into 40 shards.

    Shards are balanced by row count (``rows``). Adding a shard reassigns most rows, so ``grown_shard`` is null.
    A document's ``size`` is the byte length of its text plus 16 bytes for its id and length.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    return assign_shards(
        _read_table(spark, data_dir, "documents").select("doc_id", "text"), SHARDS
    ).select(
        "doc_id",
        (F.length(text).cast("long") + 16).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def tokenizer_path(tokenizer_dir: str | None = None, name: str = TOKENIZER_FILE) -> str:
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{name}"


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, f"{data_dir}/{name}.parquet")


def _read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, f"{data_dir}/documents.parquet", spread_by="doc_id")


def _n_tokens() -> Column:
    return F.expr(f"length(ids) DIV {ID.itemsize}").alias("n_tokens")
