"""Language identification with interpolated Kneser-Ney character n-gram models (Chen and Goodman, 1998).

Spark counts the n-grams of all labelled texts and estimates the models. The models are then serialised with the tasks
as sorted hash arrays, so inference over a corpus takes one scan and no shuffle.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.llm.frames import broadcast_if_small, most_frequent
from cartloom.llm.words import iter_text_chunks, lengths_to_offsets
from cartloom.session import pickle_module_by_value
from cartloom.sources.store import materialize, materialize_all

pickle_module_by_value(__name__)

UNDETERMINED = "und"

_CALIBRATION_FOLDS = 5
_TEMPERATURES = tuple(2 ** (step / 2) for step in range(-4, 9))
# Lower bounds on the between-document and between-character variance of cross-entropy, in squared bits. They prevent
# a small calibration set from producing overly strict rejection thresholds.
_LEAST_DOCUMENT_VARIANCE = 0.01
_LEAST_CHARACTER_VARIANCE = 4.0
_UNSEEN_CHARACTER_PROBABILITY = 2.0**-16
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_WINDOW_CHARS = 2 << 20
_NORMALISATION_TABLE = bytes.maketrans(
    bytes(range(32)) + b"123456789", b" " * 32 + b"0" * 9
)


class HashArray(NamedTuple):
    """A lookup table from hash to numeric value, stored as two parallel arrays sorted by hash."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def summing(cls, hashes: np.ndarray, values: np.ndarray) -> "HashArray":
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        return cls(unique_hashes, np.bincount(inverse, values, len(unique_hashes)))

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the value for each hash, returning 0 for missing hashes."""
        if not len(self.hashes):
            return np.zeros(len(hashes))
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return self.values[indices] * (self.hashes[indices] == hashes)


class CharacterModel(NamedTuple):
    """The model for one language: discounted n-gram probabilities and their sum per context."""

    grams: HashArray
    contexts: HashArray

    @classmethod
    def of(cls, estimates: pa.Table, order: int) -> "CharacterModel":
        estimates = estimates.sort_by("gram")
        padded = "".join(pc.utf8_lpad(estimates["gram"], order, "\0").to_pylist())
        ngrams = _to_code_points(padded).reshape(-1, order)
        probs = estimates["share"].to_numpy()
        return cls(
            HashArray.summing(_hash_ngrams(ngrams), probs),
            HashArray.summing(_hash_ngrams(ngrams[:, :-1]), probs),
        )


class LanguageIdentifier(NamedTuple):
    """One model per language, with cross-entropy statistics calibrated on held-out documents."""

    languages: Sequence[str]
    models: Sequence[CharacterModel]
    order: int
    typical_entropies: np.ndarray
    document_variance: float
    character_variance: float
    temperature: float

    def identify(
        self,
        text: Column | str,
        max_false_rejection_rate: float = 0.01,
        min_score: float = 0.5,
    ) -> Column:
        """Return a struct of `lang_pred`, `score`, `cross_entropy` (bits per character) and `rejected` for each text.

        The prediction is the language with the lowest cross-entropy over the full text, with ties broken by name. The
        score is its calibrated probability among the trained languages. A text is rejected if it scores below
        `min_score` or its cross-entropy is an outlier for that language. The outlier threshold uses Cantelli's
        inequality to reject at most `max_false_rejection_rate` of the language's texts of the same length. Texts that
        are null or have no letters are `und`, score 0 and are rejected. If no language was trained, every text is
        `und` with score 0, but only those that are null or have no letters are rejected.
        """
        max_z_score = math.sqrt(1 / max_false_rejection_rate - 1)

        @F.arrow_udf(
            "lang_pred string, score double, cross_entropy double, rejected boolean"
        )
        def identify_languages(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self._decide(chunk, max_z_score, min_score)
                    for chunk in _normalise_texts(texts)
                ]
            )

        # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter and field that uses the result.
        return identify_languages.asNondeterministic()(text)

    def _decide(
        self, texts: list[str], max_z_score: float, min_score: float
    ) -> pa.StructArray:
        has_no_letters = np.array(
            [not any(map(str.isalpha, text)) for text in texts], bool
        )
        unknown = has_no_letters | (not self.languages)
        lengths, entropies = cross_entropies(self.models, self.order, texts)
        entropies = entropies if self.languages else np.zeros((len(texts), 1))
        best = entropies.argmin(axis=1)
        lowest = entropies.min(axis=1)
        # The standard error of a mean over n characters falls as 1 / sqrt(n), so scale entropy margins by sqrt(n).
        score = 1 / np.exp2(
            (lowest[:, None] - entropies) * np.sqrt(lengths)[:, None] / self.temperature
        ).sum(axis=1)
        stddev = np.sqrt(self.document_variance + self.character_variance / lengths)
        is_outlier = (
            lowest
            > np.append(self.typical_entropies, np.inf)[best] + max_z_score * stddev
        )
        fields = {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(
                np.where(unknown, len(self.languages), best)
            ),
            "score": np.where(unknown, 0.0, score),
            "cross_entropy": pa.array(lowest, mask=unknown),
            "rejected": has_no_letters | is_outlier | (score < min_score),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def fit_language_identifier(
    docs: DataFrame, order: int = 4, max_grams: int = 2_000_000
) -> LanguageIdentifier:
    """Train on the full text of every row with non-null `text` and `lang`. Rows are not deduplicated.

    Texts are lower-cased, with digits replaced by 0 and control characters by spaces. The models hold at most
    `max_grams` n-grams, split evenly across languages and orders; the probability mass of pruned n-grams backs off to
    the next shorter context. Calibration uses 20% of the texts, scored by draft models trained on the other 80%.
    """
    is_calibration = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
    labelled = docs.select(
        F.col("lang").cast("string"), "text", is_calibration.alias("calibrates")
    ).dropna()
    counts_schema = "lang string, calibrates boolean, gram string, n long"
    counts = materialize(
        labelled.mapInArrow(
            lambda batches: _count_ngrams(batches, order), counts_schema
        )
        .groupBy("lang", "gram")
        .agg(
            F.sum("n").alias("final"),
            F.sum(F.when(~F.col("calibrates"), F.col("n"))).alias("draft"),
        )
        .unpivot(["lang", "gram"], ["final", "draft"], "version", "n")
        .where("n > 0")
    )
    languages = sorted(row.lang for row in counts.select("lang").distinct().collect())
    estimates = materialize(
        _estimate_kneser_ney(
            counts, order, max_grams // (order * max(1, len(languages)))
        )
    )

    def collect_models(version: str) -> list[CharacterModel]:
        table = estimates.where(F.col("version") == version).drop("version").toArrow()
        return [
            CharacterModel.of(table.filter(pc.field("lang") == language), order)
            for language in languages
        ]

    calibration = _calibrate(
        labelled.where("calibrates"), languages, collect_models("draft"), order
    )
    return LanguageIdentifier(languages, collect_models("final"), order, *calibration)


def cross_entropies(
    models: Sequence[CharacterModel], order: int, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's length (with a trailing space) and its cross-entropy per model, in bits per character."""
    lengths = np.array([len(text) + 1 for text in texts], np.int64)
    bits = np.zeros((len(texts), len(models)))
    for ngrams, codes, text_ids, starts in _iter_ngram_windows(texts, order):
        lookups = [
            [
                np.unique(_hash_ngrams(part), return_inverse=True)
                for part in (ngrams[:, offset:], ngrams[:, offset:-1])
            ]
            for offset in reversed(range(order))
        ]
        for model_index, model in enumerate(models):
            probability = _UNSEEN_CHARACTER_PROBABILITY
            for (suffixes, suffix_indices), (contexts, context_indices) in lookups:
                backoff_weights = 1 - model.contexts.get(contexts)
                probability = (
                    model.grams.get(suffixes)[suffix_indices]
                    + backoff_weights[context_indices] * probability
                )
            bits[text_ids, model_index] -= np.add.reduceat(
                np.log2(probability).take(codes), starts
            )
    return lengths, bits / lengths[:, None]


def _estimate_kneser_ney(
    counts: DataFrame, order: int, max_ngrams_per_order: int
) -> DataFrame:
    """Compute each retained n-gram's `share`: its discounted count divided by its context total, both before pruning.

    Lower orders use continuation counts: the number of distinct characters seen before the n-gram.
    """
    model_keys, n = ["version", "lang"], F.col("n")
    suffixes = F.array(
        *[F.substring("gram", -length, length) for length in range(2, order + 1)]
    ).cast("array<string>")
    continuations = (
        counts.select(*model_keys, F.explode(suffixes).alias("gram"))
        .distinct()
        .groupBy(*model_keys, F.substring("gram", 2, order).alias("gram"))
        .agg(F.count("*").alias("n"))
    )
    derived_cols = {
        "length": F.length("gram"),
        "context": F.left("gram", F.length("gram") - 1),
    }
    adjusted_counts = materialize(
        counts.unionByName(continuations).withColumns(derived_cols)
    )

    n1 = F.count_if(n == 1) + 1
    n2 = F.count_if(n == 2) + 1
    discounts, context_totals = materialize_all(
        adjusted_counts.groupBy(*model_keys, "length").agg(
            (n1 / (n1 + 2 * n2)).alias("discount")
        ),
        adjusted_counts.groupBy(*model_keys, "context").agg(F.sum(n).alias("total")),
    )
    return (
        most_frequent(adjusted_counts, max_ngrams_per_order, by=[*model_keys, "length"])
        .join(broadcast_if_small(discounts), [*model_keys, "length"])
        .join(context_totals, [*model_keys, "context"])
        .select(
            *model_keys,
            "gram",
            ((n - F.col("discount")) / F.col("total")).alias("share"),
        )
    )


def _calibrate(
    held_out: DataFrame,
    languages: list[str],
    draft_models: list[CharacterModel],
    order: int,
) -> tuple[np.ndarray, float, float, float]:
    """Fit each language's mean cross-entropy, the variance `a + b / length`, and the lowest log-loss temperature."""

    @F.arrow_udf("length long, entropies array<double>")
    def score_texts(texts: pa.Array) -> pa.Array:
        chunk_scores = [
            cross_entropies(draft_models, order, chunk)
            for chunk in _normalise_texts(texts)
        ]
        lengths, entropies = map(np.concatenate, zip(*chunk_scores))
        columns = [lengths, pa.array(list(entropies), pa.list_(pa.float64()))]
        return pa.StructArray.from_arrays(columns, ["length", "entropies"])

    scored = materialize(
        held_out.select("lang", score_texts("text").alias("measured")).select(
            "lang", "measured.*"
        )
    )
    label_entropy = F.element_at(
        "entropies",
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")).cast(
            "int"
        ),
    )
    means = materialize(scored.groupBy("lang").agg(F.avg(label_entropy).alias("mean")))
    mean_by_language = dict(means.collect())

    def log_loss(temperature: float) -> Column:
        scale = F.sqrt("length") / temperature
        lowest = F.array_min("entropies")
        normaliser = F.aggregate(
            "entropies",
            F.lit(0.0),
            lambda acc, x: acc + F.pow(2.0, (lowest - x) * scale),
        )
        # The probability floor stops a few mislabelled rows from dominating the choice of temperature.
        return F.zeroifnull(
            F.avg(
                -F.log(F.pow(2.0, (lowest - label_entropy) * scale) / normaliser + 0.01)
            )
        )

    squared_error = (label_entropy - F.col("mean")) ** 2
    inverse_length = 1 / F.col("length")
    document_variance, character_variance, *losses = (
        scored.join(means, "lang")
        .agg(
            F.greatest(
                F.regr_intercept(squared_error, inverse_length),
                F.lit(_LEAST_DOCUMENT_VARIANCE),
            ),
            F.greatest(
                F.regr_slope(squared_error, inverse_length),
                F.lit(_LEAST_CHARACTER_VARIANCE),
            ),
            *map(log_loss, _TEMPERATURES),
        )
        .first()
    )
    mean_entropies = np.array(
        [mean_by_language.get(language, np.inf) for language in languages]
    )
    return (
        mean_entropies,
        document_variance,
        character_variance,
        _TEMPERATURES[np.argmin(np.round(losses, 9))],
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group in (
            pa.table(batch)
            .group_by(["lang", "calibrates"], use_threads=False)
            .aggregate([])
            .to_pylist()
        ):
            group_mask = pc.and_(
                *[pc.equal(batch[name], value) for name, value in group.items()]
            )
            partial_counts = [
                pa.table(
                    {"gram": ngrams.view(f"<U{order}").ravel(), "n": np.bincount(codes)}
                )
                for texts in _normalise_texts(batch["text"].filter(group_mask))
                for ngrams, codes, _, _ in _iter_ngram_windows(texts, order)
            ]
            counts = (
                pa.concat_tables(partial_counts)
                .group_by("gram", use_threads=False)
                .aggregate([("n", "sum")])
            )
            key_cols = {
                name: pa.repeat(value, len(counts)) for name, value in group.items()
            }
            yield from pa.table(
                key_cols | {"gram": counts["gram"], "n": counts["n_sum"]}
            ).to_batches()


def _normalise_texts(texts: pa.Array) -> Iterator[list[str]]:
    for chunk in iter_text_chunks(texts, _WINDOW_CHARS // 2):
        yield [
            raw.translate(_NORMALISATION_TABLE).decode(errors="replace").lower()
            for raw in chunk.to_pylist()
        ]


def _iter_ngram_windows(
    texts: list[str], order: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the n-grams of the texts in windows of bounded size.

    Each window is a tuple of its distinct n-grams as rows of code points, the row index of each n-gram in sequence,
    the indices of the texts it overlaps, and the start offset of each of those texts in the sequence.
    """
    code_points = _to_code_points(
        "".join(f"{' ' * (order - 1)}{text} " for text in texts)
    )
    bounds = lengths_to_offsets(
        np.array([len(text) + order for text in texts], np.int64)
    )
    starts, ends = bounds[:-1], bounds[1:] - order + 1
    is_ngram_start = np.ones(len(code_points), bool)
    is_ngram_start[(ends[:, None] + np.arange(order - 1)).ravel()] = False
    for offset in range(0, len(code_points) - order + 1, _WINDOW_CHARS):
        ngrams = np.lib.stride_tricks.sliding_window_view(code_points, order)[
            offset : offset + _WINDOW_CHARS
        ]
        positions = np.flatnonzero(is_ngram_start[offset : offset + len(ngrams)])
        codes, unique_hashes = pd.factorize(
            _hash_ngrams(ngrams).take(positions), size_hint=1 << 16
        )
        unique_indices = np.empty(len(unique_hashes), np.int64)
        unique_indices[codes] = positions
        text_ids = np.flatnonzero((starts < offset + len(ngrams)) & (ends > offset))
        yield np.ascontiguousarray(
            ngrams[unique_indices]
        ), codes, text_ids, np.searchsorted(positions, starts[text_ids] - offset)


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash of each row of code points. Leading zeros do not affect the hash."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes += column
        hashes *= _HASH_BASE
    return hashes
