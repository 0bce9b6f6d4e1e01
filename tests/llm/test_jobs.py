"""Validate the jobs on a sample corpus against reference SQL where possible, and otherwise against held-out rows."""

import pytest
from pyspark.sql import functions as F

from cartloom.llm import jobs, jobs_sql
from cartloom.llm.tables import read_table
from tests.llm.corpus import run_sql, write_folder
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def corpus(data_root):
    return str(data_root / "sf0.01")


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.benchmark_overlap, jobs_sql.BENCHMARK_OVERLAP),
        (jobs.duplicate_components, jobs_sql.DUPLICATE_COMPONENTS),
    ],
    ids=["benchmark overlap", "duplicate components"],
)
def test_job_matches_reference_sql(spark, corpus, job, statement):
    assert_same_rows(job(spark, corpus), run_sql(statement, corpus))


def test_language_model_beats_exact_unigram_baseline_on_held_out_documents(
    spark, corpus
):
    scores = jobs.score_documents(spark, corpus).toArrow()
    assert_same_rows(
        scores.drop_columns("score"), run_sql(jobs_sql.UNIGRAM_SCORES, corpus)
    )
    held_out = scores.to_pandas().query("held_out")
    assert (held_out.score > held_out.base_score).mean() > 0.95


def test_rule_based_url_verdicts_match_reference_sql(spark, corpus):
    verdicts_df = jobs.url_verdicts(spark, corpus)
    rule_verdict = F.when(F.col("rule").isNotNull(), F.col("verdict")).alias("verdict")
    assert_same_rows(
        verdicts_df.select("page_id", "host", "path", "rule", rule_verdict),
        run_sql(jobs_sql.RULED_URLS, corpus),
    )


def test_language_id_accuracy_on_held_out_documents(spark, corpus):
    labels = read_table(spark, corpus, "documents").select("doc_id", "lang")
    predictions = (
        jobs.identify_languages(spark, corpus)
        .where("held_out")
        .join(labels, "doc_id")
        .toPandas()
    )
    assert (
        predictions.lang == predictions.lang_pred
    ).mean() > 0.98 and predictions.rejected.mean() < 0.02


def test_toxicity_accuracy_on_held_out_documents(spark, data_root, tmp_path):
    docs, labels = (
        read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    data_dir = write_folder(
        tmp_path, documents=docs, labels=labels.where("doc_id % 4 > 0")
    )
    held_out = labels.where("doc_id % 4 = 0").select(
        "doc_id", F.col("toxic").alias("label")
    )
    positive_rates = (
        jobs.toxicity_scores(spark, data_dir)
        .join(held_out, "doc_id")
        .toPandas()
        .groupby("label")
        .toxic.mean()
    )
    assert positive_rates[1] > 0.93 and positive_rates[0] < 0.005
