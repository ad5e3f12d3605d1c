"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the source directory. All stages
except the last preserve the input schema. Handling of nulls, ties and duplicates follows the
underlying operator in `thermotill.llm`; empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotill.llm import language_id
from thermotill.llm.exact_dedup import find_exact_duplicates
from thermotill.llm.mixing import mix_sources
from thermotill.llm.queries import packing_manifest
from thermotill.llm.simhash import find_near_duplicates
from thermotill.llm.verdicts import filter_retained_documents
from thermotill.sources.tables import read_table
from thermotill.storage import scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters, or where no language is more likely than all the others."""
    return language_id.filter_by_language_score(
        docs, language_id.fit_language_model(docs)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the highest `doc_id`."""
    return filter_retained_documents(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove SimHash near-duplicates, keeping the lowest `doc_id` per connected component."""
    components = find_near_duplicates(docs, shingle_words=3, max_distance=2)
    return filter_retained_documents(
        docs, components.selectExpr("doc_id", "doc_id <=> component_id AS kept")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to balance the sources, then shuffle. Upsampled copies share the same `doc_id`."""
    wrapped = docs.select("doc_id", "text", "source", F.struct("*").alias("document"))
    return mix_sources(wrapped).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every copy into 2,048-token sequences and return a manifest of piece locations."""
    return packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_dedup", drop_near_copies),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.materialize(stage(spark, docs, sf_dir))
    return docs
