"""Pipeline that turns raw documents into training shards.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and processes
the full output of the previous stage. All stages except the last preserve the input columns.
Every stage handles nulls, empty and very long texts, duplicate rows and empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from staymart.llm.decontamination import drop_contaminated
from staymart.llm.frames import checkpoint_to_parquet
from staymart.llm.language import fit_languages, filter_by_language
from staymart.llm.near_duplicates import drop_near_duplicates
from staymart.llm.queries import MIX_BUDGET, NUM_SHARDS, plan_standard_mix
from staymart.llm.sharding import assign_shards
from staymart.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or do not confidently match a labelled language.

    Unlabelled documents are classified like any other. With no labels at all, no language is known.
    """
    return filter_by_language(docs, fit_languages(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Documents with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source (including null) to its target, using each document at most twice."""
    return plan_standard_mix(docs).apply(docs, MIX_BUDGET)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a unique (`shard`, `slot`) to every row, duplicates included, mixing shards evenly."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each to Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
