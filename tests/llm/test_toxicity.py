import random

import numpy as np
import pytest

from cartloom.functions.rows import create_small_dataframe
from cartloom.llm import toxicity
from cartloom.llm.jobs import fit_toxicity_chain
from cartloom.llm.tables import read_table
from cartloom.llm.toxicity import fit_classifier_chain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
    words,
)

# Synthetic placeholder words for insults and threats.
CATEGORY_KEYWORDS = {
    "insult": ["blorfle", "snagwit"],
    "threat": ["grumblax", "drozzle"],
}
CATEGORIES = [*CATEGORY_KEYWORDS, "toxic"]
LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"


def generate_labeled_texts(n_rows, first_seed=0):
    texts, labels = [], []
    for doc_id in range(n_rows):
        rng = random.Random(first_seed + doc_id)
        flags = [int(rng.random() < 0.2) for _ in CATEGORY_KEYWORDS]
        toxic_words = [
            rng.choice(keywords)
            for keywords, flag in zip(CATEGORY_KEYWORDS.values(), flags)
            if flag
        ]
        texts.append(
            " ".join([*words(rng.randint(5, 150), first_seed + doc_id), *toxic_words])
        )
        labels.append((doc_id, *flags, max(flags)))
    return texts, labels


def predict(spark, chain, texts):
    scored_df = documents(spark, texts).select(
        "doc_id", chain.probabilities("text").alias("chances")
    )
    return np.array([row.chances for row in sorted(scored_df.collect())])


@pytest.fixture(scope="module")
def chain(spark):
    texts, labels = generate_labeled_texts(400)
    docs = documents(
        spark,
        [*texts, *EDGE_CASE_TEXTS, texts[0]],
        [*range(400 + len(EDGE_CASE_TEXTS)), None],
    )
    edge_case_labels = [
        labels[0],
        (None, 1, 1, 1),
        (400, 0, None, 0),
        (401, None, None, None),
        (999, 1, 1, 1),
    ]
    labels = create_small_dataframe(spark, labels + edge_case_labels, LABELS_SCHEMA)
    return fit_classifier_chain(with_clashing_columns(docs), labels, CATEGORIES)


def test_predicts_every_category_on_held_out_texts(spark, chain):
    texts, labels = generate_labeled_texts(200, first_seed=1000)
    assert ((predict(spark, chain, texts) >= 0.5) == np.array(labels)[:, 1:]).mean(
        axis=0
    ).min() >= 0.99


def test_later_classifiers_use_earlier_probabilities_as_features(chain):
    assert [len(weights) - len(chain.features) for weights in chain.weights] == [
        1,
        2,
        3,
    ]
    assert (chain.weights[-1][-2:] > 1).all()


def test_scores_edge_case_and_very_long_texts(spark, chain):
    long_text = generate_text(50_000, 7)
    probabilities = predict(
        spark, chain, [*EDGE_CASE_TEXTS, long_text, long_text + " Blorfle!" * 600]
    )[:, -1]
    assert (
        (probabilities[:4] == 0).all()
        and (probabilities[:-1] < 0.5).all()
        and probabilities[-1] > 0.5
    )


def test_learns_category_from_style_alone(spark):
    # Corrupt the synthetic text by uppercasing it, inserting symbols or repeating its first word.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "%% "),
        lambda text: f"{text.split()[0]} " * 80,
    ]
    texts = [
        (
            corruptions[seed % 3](generate_text(80, seed))
            if seed % 4 == 0
            else generate_text(80, seed)
        )
        for seed in range(360)
    ]
    labels_df = create_small_dataframe(
        spark,
        [(seed, int(seed % 4 == 0)) for seed in range(240)],
        "doc_id long, spam int",
    )
    chain = fit_classifier_chain(documents(spark, texts), labels_df, ["spam"])
    assert list(predict(spark, chain, texts[240:])[:, 0] >= 0.5) == [
        seed % 4 == 0 for seed in range(240, 360)
    ]


def test_both_production_classifiers_meet_precision_and_recall_targets_on_held_out_documents(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    docs = read_table(spark, data_dir, "documents")
    probabilities_col = (
        fit_toxicity_chain(docs.filter("doc_id % 4 > 0"), data_dir)
        .probabilities("text")
        .alias("chances")
    )
    holdout_df = docs.filter("doc_id % 4 = 0").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    rows = holdout_df.select("quality", "toxic", probabilities_col).collect()
    labels = np.array([(row.quality == 0, row.toxic == 1) for row in rows])
    predictions = np.array([row.chances for row in rows]) >= 0.5
    n_true_positives = (labels & predictions).sum(axis=0)
    assert (n_true_positives >= np.array([0.7, 0.9]) * labels.sum(axis=0)).all()
    assert (n_true_positives >= np.array([0.9, 0.98]) * predictions.sum(axis=0)).all()


def test_chained_probabilities_are_out_of_fold_and_sample_size_is_capped(
    spark, monkeypatch
):
    """The first label is random and can only be memorized, so its out-of-fold probability must not correlate with it."""
    rng, fit_calls = random.Random(0), []
    labels = [(doc_id, *[rng.randint(0, 1)] * 3) for doc_id in range(300)]
    original_fit_logistic = toxicity._fit_logistic
    monkeypatch.setattr(
        toxicity,
        "_fit_logistic",
        lambda *args: fit_calls.append(args) or original_fit_logistic(*args),
    )
    docs = documents(spark, [generate_text(100, seed) for seed in range(300)])
    fit_classifier_chain(
        docs,
        create_small_dataframe(spark, labels, LABELS_SCHEMA),
        ["insult", "toxic"],
        max_labelled_rows=250,
    )

    design_matrix, targets, *_ = fit_calls[-1]
    assert (
        len(targets) == 250
        and abs(np.corrcoef(design_matrix.values[-250:], targets)[0, 1]) < 0.2
    )


@pytest.mark.parametrize("n_docs", [0, 3])
def test_predicts_non_toxic_without_positive_examples(spark, n_docs):
    labels_df = create_small_dataframe(spark, [(0, 0, 0, 0)], LABELS_SCHEMA)
    chain = fit_classifier_chain(
        documents(spark, ["ka ki"] * n_docs), labels_df, ["insult", "toxic"]
    )
    assert predict(spark, chain, ["ka ki", "blorfle", None]).max() < 1e-6
