"""Corpus jobs: each applies one operator, with its production settings, to the tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.llm.decontamination import find_contamination
from cartloom.llm.language_id import fit_language_identifier
from cartloom.llm.lm_scoring import RecurrentLanguageModel
from cartloom.llm.mixing import SourceMix
from cartloom.llm.near_duplicates import near_duplicate_classes
from cartloom.llm.tables import read_table
from cartloom.llm.token_counts import length_histogram
from cartloom.llm.toxicity import ClassifierChain, fit_classifier_chain
from cartloom.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls

TOXIC_PROBABILITY = 0.5
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
MIX_SETTINGS = {"weights": (3, 1, 2), "budget_share": 1.5, "max_epochs": 2}
# Sampling weights for documents labelled good and poor quality. Unlabelled documents have weight 1.
GOOD_WEIGHT, POOR_WEIGHT = 2.0, 0.25


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a recurrent language model trained on 90% of the documents."""
    return RecurrentLanguageModel(
        read_table(spark, data_dir, "documents"), learn_from=~_in_fold(0, of=10)
    ).score()


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: the number of overlapping words and the items matched."""
    overlap = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's poor-quality and toxicity probabilities with a model trained on the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select(
        "doc_id",
        fit_toxicity_chain(docs, data_dir).probabilities("text").alias("probability"),
    )
    return scored.select(
        "doc_id",
        (F.col("probability.toxic") >= TOXIC_PROBABILITY).alias("toxic"),
        F.col("probability.toxic").alias("toxic_probability"),
        F.col("probability.poor").alias("poor_probability"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the size of the corpus."""
    return quality_weighted_mix(
        read_table(spark, data_dir, "documents"), data_dir
    ).decisions()


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with character n-gram models trained on 75% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=4)
    language = fit_language_identifier(docs.filter(~is_held_out)).identify("text")
    predictions = docs.select(
        "doc_id", is_held_out.alias("held_out"), language.alias("language")
    )
    return predictions.select("doc_id", "held_out", "language.*")


def token_length_histogram(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Count documents by length in tokens. The default vocabulary is loaded from `$TOKENIZER_DIR`."""
    tokenizer_path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY
    )
    return length_histogram(read_table(spark, data_dir, "documents"), tokenizer_path)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to its URL's similarity to the allowed URLs."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of near-duplicate documents (Jaccard similarity >= 0.8 on four-word shingles)."""
    return near_duplicate_classes(
        read_table(spark, data_dir, "documents"), shingle_words=4
    )


def fit_toxicity_chain(docs: DataFrame, data_dir: str) -> ClassifierChain:
    """Fit a classifier chain on the labels table that predicts `poor` first, then `toxic`."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    targets = labels.select("doc_id", (F.col("quality") == 0).alias("poor"), "toxic")
    return fit_classifier_chain(docs, targets, ["poor", "toxic"])


def quality_weighted_mix(docs: DataFrame, data_dir: str) -> SourceMix:
    """Build the production mix, upweighting documents labelled good quality when sampling fractional epochs."""
    weight = F.when(F.col("quality") > 0, GOOD_WEIGHT).when(
        F.col("quality") == 0, POOR_WEIGHT
    )
    quality_weights = read_table(docs.sparkSession, data_dir, "labels").select(
        "doc_id", weight.alias("quality")
    )
    return SourceMix(docs, quality=quality_weights, **MIX_SETTINGS)


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
