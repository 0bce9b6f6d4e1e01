"""Toxicity by a classifier chain (Read et al., 2011): one logistic model per category, each seeing those before it.

A later model learns from out-of-fold probabilities of the earlier categories. In-sample ones would be too good, and
teach it to trust them more than they deserve on new documents.
"""

import string
from collections.abc import Iterator, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.llm.frames import broadcast_if_small
from cartloom.llm.words import (
    ASCII_NON_ALPHANUMERIC,
    Words,
    to_list_array,
    hash_words,
    iter_text_chunks,
    split_words,
)
from cartloom.operators.sampling import sample_rows
from cartloom.session import map_concurrently, pickle_module_by_value
from cartloom.sources.store import materialize

pickle_module_by_value(__name__)

# Besides whole words, their first bytes are features, so that an insult is recognised under an unseen ending.
_PREFIX_BYTES = (4, 5, 6, 7)
# Shouting and spam show in how a text is written, so it is also marked by the shares that these kinds of bytes reach.
_STYLE_BYTES = tuple(
    kind.encode()
    for kind in (string.punctuation, string.ascii_uppercase, string.digits)
)
_STYLE_SHARES = (0.04, 0.08, 0.16, 0.32, 0.64)
_NO_FOLD = -1
# Five features per word take about forty times the memory of the text.
_CHUNK_BYTES = 1 << 20


class _SparseFeatures(NamedTuple):
    """A sparse matrix with a row per text. A word has the root of its occurrences per hundred words, a style mark 1."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)


class ClassifierChain(NamedTuple):
    """Per category, weights for the hashed `features`, then the intercept, then one for each earlier category."""

    categories: Sequence[str]
    features: np.ndarray
    weights: Sequence[np.ndarray]

    def probabilities(self, text: Column | str) -> Column:
        """A struct with the probability of each category for a whole text. One without words, or null, gets zeros."""

        @F.arrow_udf(
            f"struct<{', '.join(f'`{category}` double' for category in self.categories)}>"
        )
        def run_chain(texts: pa.Array) -> pa.Array:
            columns = np.concatenate(
                [
                    self._predict(chunk)
                    for chunk in iter_text_chunks(texts, _CHUNK_BYTES)
                ],
                axis=1,
            )
            return pa.StructArray.from_arrays(list(columns), list(self.categories))

        # So marked, the texts are not scored again for each filter and field that uses the result.
        return run_chain.asNondeterministic()(text)

    def _predict(self, texts: pa.LargeBinaryArray) -> np.ndarray:
        _, features, n_words = _featurise(texts, self.features)
        earlier = []
        for weights in self.weights:
            earlier.append(
                _sigmoid(
                    _append_chain_features(features, len(self.features), earlier).times(
                        weights
                    )
                )
            )
        return np.array(earlier) * (n_words > 0)


def fit_classifier_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_labelled_rows: int = 40_000,
    n_folds: int = 4,
    features_per_model: int = 1000,
    l1_penalty: float = 0.5,
    seed: int = 42,
) -> ClassifierChain:
    """Learn the 0/1 columns `categories` of `labels`, in that order, from the texts of `docs` with the same `doc_id`.

    Training uses a repeatable sample of at most `max_labelled_rows` documents. Each model takes the features that are
    most over-represented in its category, and gives them weights of at least 0, so harmless words never excuse
    harmful ones. A fold's models neither choose their features nor their weights from that fold.

    Equal texts count once, and where their labels disagree 1 wins. A null label leaves the row out of that category's
    training. A category without a positive example gets a probability near 0 for every text.
    """
    names = [f"label_{link}" for link in range(len(categories))]
    examples = _sample_examples(
        docs, labels, dict(zip(names, categories)), max_labelled_rows, n_folds, seed
    )
    chosen = _select_features(examples, names, n_folds, features_per_model)
    vocabulary = np.unique(np.concatenate(list(chosen.values())))
    table, features = _collect_features(examples, vocabulary)

    folds = table["fold"].to_numpy()
    chain = []
    out_of_fold = []
    for name in names:
        design = _append_chain_features(features, len(vocabulary), out_of_fold)
        targets = table[name].fill_null(-1).to_numpy()
        held_out = np.zeros(len(folds))
        for fold in [_NO_FOLD] if name == names[-1] else [*range(n_folds), _NO_FOLD]:
            usable = np.isin(vocabulary, chosen[name, fold])
            weights = _fit_logistic(
                design,
                np.where(folds == fold, -1, targets),
                usable,
                len(chain),
                l1_penalty,
            )
            held_out[folds == fold] = _sigmoid(design.times(weights))[folds == fold]
        chain.append(weights)
        out_of_fold.append(held_out)
    return ClassifierChain(tuple(categories), vocabulary, chain)


def _sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: dict[str, str],
    max_rows: int,
    n_folds: int,
    seed: int,
) -> DataFrame:
    flags = [
        F.max((F.col(category).cast("int") > 0).cast("int")).alias(name)
        for name, category in categories.items()
    ]
    labelled = (
        labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(*flags)
    )
    sampled = materialize(sample_rows(labelled, max_rows, ["doc_id"], seed))
    examples = materialize(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(broadcast_if_small(sampled), "doc_id")
        .groupBy("text")
        .agg(*[F.max(name).alias(name) for name in categories])
        .withColumn("draw", F.xxhash64(F.lit(seed), "text"))
    )
    # An id that many texts share could otherwise take the sample past its bound.
    last_draw = (
        examples.select("draw")
        .orderBy("draw")
        .limit(max_rows)
        .agg(F.max("draw"))
        .first()[0]
    )
    return examples.where(F.col("draw") <= F.lit(last_draw)).withColumn(
        "fold", F.pmod("draw", F.lit(n_folds))
    )


def _select_features(
    examples: DataFrame, names: list[str], n_folds: int, limit: int
) -> dict[tuple[str, int], np.ndarray]:
    """For each label and left-out fold, the features whose documents are most often positive, by z-score."""
    groups = ["fold", *names]

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, rows in (
                batch.select(groups).to_pandas().groupby(groups).indices.items()
            ):
                for chunk in iter_text_chunks(batch["text"].take(rows), _CHUNK_BYTES):
                    hashes, features, _ = _featurise(chunk)
                    counts = {"feature": hashes, "n": np.bincount(features.columns)}
                    yield pa.record_batch(
                        counts
                        | {
                            name: np.full(len(hashes), int(v))
                            for name, v in zip(groups, key)
                        }
                    )

    cases = list(product(names, [*range(n_folds), _NO_FOLD]))
    sums = [
        F.expr(
            f"sum(if({name} = {label} AND fold != {fold}, n, 0)) AS n_{case}_{label}"
        )
        for case, (name, fold) in enumerate(cases)
        for label in (0, 1)
    ]
    schema = ", ".join(f"{name} long" for name in ("feature", "n", *groups))
    counts = examples.fillna(-1, names).mapInArrow(count_documents, schema)
    counts = materialize(
        counts.groupBy("feature").agg(F.sum("n").alias("n"), *sums).where("n > 1")
    )
    totals = examples.withColumn("n", F.lit(1)).agg(*sums).fillna(0).first()

    def strongest(case: int) -> np.ndarray:
        negatives = f"n_{case}_0"
        positives = f"n_{case}_1"
        rate = totals[positives] / (totals[negatives] + totals[positives] or 1)
        n = F.col(negatives) + F.col(positives)
        excess = F.try_divide(F.col(positives) - rate * n, F.sqrt(n))
        ranked = counts.where((F.col(positives) > 1) & (excess > 0)).orderBy(
            excess.desc(), "feature"
        )
        return np.array(
            [row.feature for row in ranked.limit(limit).select("feature").collect()],
            np.int64,
        )

    return dict(
        zip(
            cases, map_concurrently(examples.sparkSession, strongest, range(len(cases)))
        )
    )


def _collect_features(
    examples: DataFrame, vocabulary: np.ndarray
) -> tuple[pa.Table, _SparseFeatures]:
    """The sample's folds and labels, and its texts reduced to the chosen features."""

    @F.arrow_udf("array<struct<column int, value float>>")
    def sparse_rows(texts: pa.Array) -> pa.Array:
        parts = []
        for chunk in iter_text_chunks(texts, _CHUNK_BYTES):
            _, found, _ = _featurise(chunk, vocabulary)
            entries = [found.columns.astype(np.int32), found.values.astype(np.float32)]
            parts.append(
                to_list_array(
                    pa.StructArray.from_arrays(entries, ["column", "value"]),
                    found.rows,
                    found.n_rows,
                )
            )
        return pa.concat_arrays(parts)

    table = (
        examples.withColumn("entries", sparse_rows("text"))
        .drop("text")
        .toArrow()
        .sort_by("draw")
    )
    entries = table["entries"].combine_chunks()
    columns, values = (field.to_numpy() for field in entries.flatten().flatten())
    return table, _SparseFeatures(
        len(table), pc.list_parent_indices(entries).to_numpy(), columns, values
    )


def _featurise(
    texts: pa.LargeBinaryArray, vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, _SparseFeatures, np.ndarray]:
    """The feature hashes (those given, else all that occur), the texts' values for them, and their word counts."""
    words = split_words(texts, ASCII_NON_ALPHANUMERIC)
    hashes = hash_words(words.vocabulary, _PREFIX_BYTES).view(np.int64)
    exists = (
        pc.binary_length(words.vocabulary).to_numpy()
        >= np.array([0, *_PREFIX_BYTES])[:, None]
    )
    marked_rows, marks = np.nonzero(_extract_style_features(texts, words))
    vocabulary = (
        pd.unique(np.append(hashes[exists], marks))
        if vocabulary is None
        else vocabulary
    )
    index = pd.Index(vocabulary)
    columns = np.full(hashes.shape, -1)
    columns[exists], mark_columns = index.get_indexer(
        hashes[exists]
    ), index.get_indexer(marks)

    relevant = np.flatnonzero((columns >= 0).any(axis=0)[words.codes])
    found = columns[:, words.codes[relevant]]
    cells, counts = np.unique(
        (words.owners[relevant] << 32 | found)[found >= 0], return_counts=True
    )
    values = np.sqrt(100 * counts / np.maximum(words.counts[cells >> 32], 100))

    marked = np.sort((marked_rows << 32 | mark_columns)[mark_columns >= 0])
    places = np.searchsorted(cells, marked)
    cells = np.insert(cells, places, marked)
    values = np.insert(values, places, 1.0)
    return (
        vocabulary,
        _SparseFeatures(len(texts), cells >> 32, cells & 0xFFFFFFFF, values),
        words.counts,
    )


def _extract_style_features(texts: pa.LargeBinaryArray, words: Words) -> np.ndarray:
    """A row per text: whether its symbols, capitals, digits and directly repeated words reach each of the shares."""
    raw, owners = texts.to_pylist(), words.owners
    shares = [
        [1 - len(text.translate(None, kind)) / len(text) if text else 0 for text in raw]
        for kind in _STYLE_BYTES
    ]
    repeats = (np.diff(words.codes) == 0) & (np.diff(owners) == 0)
    shares.append(
        np.bincount(owners[1:][repeats], minlength=len(raw))
        / np.maximum(words.counts, 1)
    )
    return np.hstack([np.greater_equal.outer(share, _STYLE_SHARES) for share in shares])


def _append_chain_features(
    features: _SparseFeatures, n_features: int, earlier: Sequence[np.ndarray]
) -> _SparseFeatures:
    """The features, followed by a column of ones and the probabilities of the earlier categories."""
    n_rows = features.n_rows
    n_added = 1 + len(earlier)
    return _SparseFeatures(
        n_rows,
        np.concatenate([features.rows, np.tile(np.arange(n_rows), n_added)]),
        np.concatenate(
            [features.columns, np.repeat(n_features + np.arange(n_added), n_rows)]
        ),
        np.concatenate([features.values, np.ones(n_rows), *earlier]),
    )


def _fit_logistic(
    design: _SparseFeatures,
    targets: np.ndarray,
    usable: np.ndarray,
    n_earlier: int,
    l1_penalty: float,
    n_steps: int = 400,
) -> np.ndarray:
    """Weights by accelerated proximal gradient descent, from the usable features of rows whose target is 0 or 1."""
    n_features = len(usable)
    n_weights = len(usable) + 1 + n_earlier
    weights = np.zeros(n_weights)
    weights[n_features] = np.log(
        ((targets == 1).sum() + 1e-9) / ((targets == 0).sum() + 1)
    )
    kept = (targets[design.rows] >= 0) & np.append(
        usable, np.ones(1 + n_earlier, bool)
    )[design.columns]
    design = _SparseFeatures(
        design.n_rows, design.rows[kept], design.columns[kept], design.values[kept]
    )

    def column_sums(per_row: np.ndarray) -> np.ndarray:
        return np.bincount(
            design.columns, design.values * per_row[design.rows], n_weights
        )

    # This diagonal bounds the Hessian from above, so a step of its inverse cannot overshoot.
    step = 1 / (column_sums(design.times(np.ones(n_weights))) / 4 + 1e-9)
    ahead = weights
    for number in range(n_steps):
        updated = ahead - step * column_sums(_sigmoid(design.times(ahead)) - targets)
        updated[:n_features] = np.maximum(updated - step * l1_penalty, 0)[:n_features]
        ahead = updated + number / (number + 3) * (updated - weights)
        weights = updated
    return weights


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
