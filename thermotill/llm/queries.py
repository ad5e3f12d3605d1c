"""Queries that run the LLM operators with production settings on tables in a source directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotill.llm import language_id, token_shards
from thermotill.llm.exact_dedup import find_exact_duplicates
from thermotill.llm.html_extraction import extract_main_text
from thermotill.llm.mixing import mix_sources
from thermotill.llm.packing import PackingConfig, pack_pieces
from thermotill.llm.quality import evaluate_document_quality
from thermotill.llm.simhash import find_near_duplicates
from thermotill.llm.tokenizing import vocabulary_path
from thermotill.sources.tables import read_table
from thermotill.storage import scratch

BYTE_VOCABULARY = "byte_bpe_50k.json"
BYTE_END_ID = 1
WORD_VOCABULARY = "word_bpe_49k.json"
WORD_END_ID = 2


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language. A quarter is `held_out` of training to measure accuracy."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, source_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = language_id.fit_language_model(docs.filter("NOT held_out"))
    return language_id.identify_languages(docs, model).drop("text", "lang")


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the canonical document id and size of each document's exact-duplicate group."""
    duplicates = find_exact_duplicates(read_table(spark, source_dir, "documents"))
    return duplicates.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    texts = extract_main_text(read_table(spark, source_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def stored_token_ids(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token shards to `output_dir` or scratch space, then read back one row per document."""
    output_dir = output_dir or scratch.new_folder(spark, "tokens")
    docs = read_table(spark, source_dir, "documents")
    token_shards.write_token_shards(
        docs, output_dir, vocabulary_path(WORD_VOCABULARY), WORD_END_ID
    )
    stored_docs = token_shards.read_documents(spark, output_dir)
    return stored_docs.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    duplicates = find_near_duplicates(read_table(spark, source_dir, "documents"))
    return duplicates.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate removal counts and filter flags."""
    return evaluate_document_quality(read_table(spark, source_dir, "documents")).drop(
        "clean_text"
    )


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the position of each document piece in the 2,048-token training sequences."""
    return packing_manifest(read_table(spark, source_dir, "documents"))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack the documents and return their pieces, with a checksum in place of the token ids."""
    pieces = pack_pieces(
        docs, PackingConfig(vocabulary_path(BYTE_VOCABULARY), BYTE_END_ID)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    position_columns = ("sequence_id", "offset")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *position_columns
    )


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a shuffled, corpus-sized mix, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, source_dir, "documents"))
