"""Build a training mix from raw documents: toxicity and language filters, deduplication, decontamination, mixing.

Each stage takes a Spark session, the previous stage's output, and the directory containing the `labels` and
`benchmark` tables. All stages preserve their input columns, regardless of name, and return an empty DataFrame for
empty input.

    spark-submit corpus_pipeline.py <data folder> <output folder>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from cartloom.llm.decontamination import remove_contamination
from cartloom.llm.jobs import (
    TOXIC_PROBABILITY,
    quality_weighted_mix,
    fit_toxicity_chain,
)
from cartloom.llm.language_id import fit_language_identifier
from cartloom.llm.near_duplicates import drop_near_duplicates
from cartloom.llm.tables import read_table
from cartloom.session import build_session
from cartloom.sources.store import Store, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain fitted on labelled rows. Null and empty texts are kept."""
    return docs.filter(
        fit_toxicity_chain(docs, sf_dir).probabilities("text")["toxic"]
        < TOXIC_PROBABILITY
    )


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the languages learned from rows with a `lang`."""
    return docs.filter(~fit_language_identifier(docs).identify("text")["rejected"])


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest ID, per group of exact or near duplicates. Texts without words are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages and drop fully contaminated documents. Other rows are unchanged."""
    return remove_contamination(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the target source weights; `epoch` indexes each document's copies."""
    return quality_weighted_mix(docs, sf_dir).documents()


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Each stage writes Parquet that the next stage reads."""
    store = Store(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            docs = store.write(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output_dir", help="the folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)
