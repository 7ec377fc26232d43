"""The corpus operators applied, with their production settings, to a folder of tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from staymart.llm import (
    context_mixing,
    decontamination,
    extraction,
    language,
    layouts,
    mixing,
    near_duplicates,
    quality,
    sharding,
    tokens,
    unigrams,
)
from staymart.llm.frames import bounded_sample, null_to_empty, checkpoint_to_parquet
from staymart.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
NUM_SHARDS = 16
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_PASSES = 2
MIN_QUALITY = 0.7
LAYOUT_PAGES = 1500
CRAWLED_TRAINING_PAGES = 150


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept out of training, by its id alone. One without an id is not."""
    remainder = crc32(col("doc_id").cast("string")) % folds
    return remainder.eqNullSafe(fold).alias("held_out")


def plan_standard_mix(documents: DataFrame) -> mixing.MixPlan:
    weights = mixing.round_robin_weights(SOURCE_WEIGHTS)
    return mixing.plan_mix(documents, weights, [MIX_BUDGET], max_passes=MAX_PASSES)


def token_counts(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Each document's tokens, whether they overflow the context, and how many characters fit."""
    vocabulary = os.path.join(
        tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
    )
    documents = read_table(spark, folder, "documents")
    return tokens.count_tokens(documents, vocabulary, budgets=[CONTEXT_TOKENS]).select(
        "doc_id",
        octet_length(null_to_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        col("fitting_chars")[0].alias("fitting_chars"),
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, by a model that has not seen a quarter of the documents."""
    documents = read_table(spark, folder, "documents")
    unseen = held_out(4, 2)
    model = language.fit_languages(documents.filter(~unseen))
    judged = language.identify_language(documents, model)
    return judged.select("doc_id", unseen, "lang_pred", "score")


def stratified_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of shards with equal row counts and the same mixture of sources."""
    entries = read_table(spark, folder, "documents").select(
        "doc_id",
        "source",
        (octet_length(null_to_empty("text")).cast("long") + 1).alias("size"),
        crc32(null_to_empty("text")).alias("text_crc32"),
    )
    return sharding.assign_shards(entries, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality, by a model that has not seen a quarter of the labels."""
    documents, labels = (
        read_table(spark, folder, name) for name in ("documents", "labels")
    )
    unseen = held_out(4, 2)
    text = null_to_empty("text")
    # Source and language are left out, so that a text scores alike wherever it is from.
    metadata = {
        "size_class": length(F.bin(octet_length(text))),
        "ends_sentence": text.endswith("."),
    }
    described = documents.select("doc_id", "text").withColumns(metadata)
    model = quality.fit_quality(
        described, labels.filter(~unseen), metadata=list(metadata)
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return quality.score_quality(described, model).select(
        "doc_id", unseen, "score", predicted
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability under context mixing and under word unigrams, a fifth unseen."""
    documents = read_table(spark, folder, "documents").select(
        "doc_id", held_out(5, 1), "text"
    )
    training = documents.filter("NOT held_out")
    baseline = unigrams.fit_unigrams(training)
    scored = context_mixing.score_texts(
        documents, context_mixing.fit_contexts(training)
    )
    return unigrams.score_unigrams(scored, baseline).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(baseline.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the smallest id among its exact and near copies."""
    documents = read_table(spark, folder, "documents")
    return near_duplicates.find_near_duplicates(documents).select("doc_id", "class_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's main text, by a model of common layouts and of pages that label themselves."""
    pages = read_table(spark, folder, "pages")
    crawled = extraction.auto_label_pages(
        bounded_sample(pages, CRAWLED_TRAINING_PAGES, 0, "page_id")
    )
    labelled = checkpoint_to_parquet(
        layouts.generate_pages(spark, LAYOUT_PAGES).union(crawled), "labelled"
    )
    extracted = extraction.extract_text(pages, extraction.fit_extractor(labelled))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the standard mix takes of each document."""
    return plan_standard_mix(read_table(spark, folder, "documents")).report(MIX_BUDGET)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    documents, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
