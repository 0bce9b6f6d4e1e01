"""Mix sources to target weights using full epochs, plus a weighted sample for the remaining fractional epoch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.llm.frames import broadcast_if_small, unique_column_name, with_prefix_sums
from cartloom.llm.words import word_count
from cartloom.sources.store import materialize


class SourceMix:
    """Sampling plan that determines how often each document (`doc_id`, `text`, `source`) appears in a training mix.

    A budget of `budget_share` times the corpus size is allocated to the sources by weight. Each source is capped at
    `max_epochs` epochs, and any excess is redistributed to the other sources by weight. A source first contributes as
    many full epochs as fit in its target. To fill the remainder, each document gets the sampling key Exp(1) / quality,
    and documents are selected in ascending key order while that brings the total closer to the target. This is weighted
    sampling without replacement (Efraimidis and Spirakis, 2006), and it misses a target by at most half a document.

    `weights` is either a DataFrame of `source` and `weight`, where missing sources default to 0, or a sequence assigned
    round-robin to the sources in code point order, nulls last. `quality` is either a column expression over the
    documents or a DataFrame of `doc_id` and `quality`, where missing documents default to 1. `size` is a column
    expression that defaults to the word count.

    A null source is treated as a separate source, and null text has size 0. Null quality defaults to 1, and documents
    whose quality is not positive appear only in full epochs. Sampling keys are hashes of the seed, ID and text, so
    results are reproducible on any cluster, and rows with the same ID and text are selected or skipped together.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame | Sequence[float],
        budget_share: float = 1.0,
        max_epochs: float = 4.0,
        quality: Column | DataFrame | None = None,
        size: Column | None = None,
        seed: int = 42,
    ):
        self._quality_name = unique_column_name(docs, "quality")
        self._docs = docs = _with_quality(docs, quality, self._quality_name)
        self._key = _exponential_sampling_key(
            F.coalesce(F.col(self._quality_name).cast("double"), F.lit(1.0)), seed
        )
        size = word_count("text") if size is None else F.zeroifnull(size).cast("long")
        self._sized = materialize(
            docs.select(
                "doc_id", _source_key(), size.alias("size"), self._key.alias("key")
            )
        )

        sources = materialize(
            self._sized.groupBy("source_key").agg(F.sum("size").alias("source_size"))
        )
        targets = materialize(
            _with_targets(_with_weights(sources, weights), budget_share, max_epochs)
        )
        self._plan = materialize(
            targets.join(_find_cutoff_keys(self._sized, targets), "source_key", "left")
        )

    def sources(self) -> DataFrame:
        """Return one row per source with `source`, `weight`, `source_size`, `target` and its full `epochs`."""
        return self._plan.select(
            "source_key.source", "weight", "source_size", "target", "epochs"
        )

    def decisions(self) -> DataFrame:
        """Return the sampling decision for each document.

        The columns are `doc_id`, `size`, `source_size`, `target`, `taken` (total sampled size), `copies` and `source`.
        """
        copies = _copy_count(F.col("key"), F.col("epochs"), F.col("last_key"))
        return self._sized.join(broadcast_if_small(self._plan), "source_key").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (copies * F.col("size")).alias("taken"),
            copies.alias("copies"),
            "source_key.source",
        )

    def documents(self) -> DataFrame:
        """Return one row per sampled copy, with the input columns plus `epoch` (overwritten if it already exists)."""
        plan_col = unique_column_name(self._docs, "plan")
        key_col = unique_column_name(self._docs, "source_key")
        plan = self._plan.select(
            F.col("source_key").alias(key_col),
            F.struct("epochs", "last_key").alias(plan_col),
        )
        docs_with_plan = self._docs.join(
            broadcast_if_small(plan), F.struct("source") == F.col(key_col)
        )
        copies = _copy_count(
            self._key, F.col(plan_col)["epochs"], F.col(plan_col)["last_key"]
        )
        epochs = F.when(copies > 0, F.sequence(F.lit(0), copies - 1))
        return docs_with_plan.withColumn("epoch", F.explode(epochs)).drop(
            plan_col, key_col, self._quality_name
        )


def _source_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return F.struct("source").alias("source_key")


def _with_quality(
    docs: DataFrame, quality: Column | DataFrame | None, output_col: str
) -> DataFrame:
    if not isinstance(quality, DataFrame):
        return docs.withColumn(output_col, F.lit(quality))
    id_col = unique_column_name(docs, "rated_id")
    quality_scores = materialize(
        quality.groupBy(F.col("doc_id").alias(id_col)).agg(
            F.max("quality").alias(output_col)
        )
    )
    return docs.join(
        broadcast_if_small(quality_scores), F.col("doc_id") == F.col(id_col), "left"
    ).drop(id_col)


def _exponential_sampling_key(quality: Column, seed: int) -> Column:
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5
    ) / float(2**52)
    return F.when((quality > 0) & ~F.isnan(quality), -F.log(uniform) / quality)


def _copy_count(sampling_key: Column, epochs: Column, cutoff_key: Column) -> Column:
    return epochs + F.when(sampling_key <= cutoff_key, 1).otherwise(0)


def _with_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy(_source_key()).agg(
            F.max("weight").cast("double").alias("weight")
        )
        return sources.join(source_weights, "source_key", "left").withColumn(
            "weight", F.greatest("weight", F.lit(0.0))
        )
    ranked = with_prefix_sums(
        sources, [F.asc_nulls_last("source_key.source")], {"rank": F.lit(1)}
    )
    round_robin_weight = F.get(
        F.lit([float(weight) for weight in weights]),
        (F.col("rank") % len(weights)).cast("int"),
    )
    return ranked.withColumn("weight", round_robin_weight).drop("rank")


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add `target` and `epochs` using closed-form water-filling, where each source gets `min(level * weight, limit)`.

    Sources saturate in order of `limit / weight`. Assuming that any prefix of that order is saturated gives a lower
    bound on the level. The bound is exact for the correct prefix, so the level is the maximum over all prefixes.
    """
    weight = F.col("weight")
    limit = F.col("source_size") * float(max_epochs)
    total_size, total_weight = sources.agg(
        F.zeroifnull(F.sum("source_size")), F.zeroifnull(F.sum(weight))
    ).first()
    prefix_sums = with_prefix_sums(
        sources.filter(weight > 0),
        [limit / weight, "source_key"],
        {"limits": limit, "weights": weight},
    )
    candidate_levels = F.try_divide(
        budget_share * total_size - F.col("limits"), total_weight - F.col("weights")
    )
    level = prefix_sums.agg(F.zeroifnull(F.max(candidate_levels))).first()[0]
    return sources.withColumn("target", F.least(weight * level, limit)).withColumn(
        "epochs",
        F.zeroifnull(F.floor(F.try_divide("target", "source_size"))).cast("int"),
    )


def _find_cutoff_keys(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the largest sampling key included in each source's fractional epoch."""
    remainder = F.col("target") - F.col("epochs") * F.col("source_size")
    sizes_by_key = (
        doc_sizes.filter("key IS NOT NULL")
        .groupBy("source_key", "key")
        .agg(F.sum("size").alias("size"))
    )
    return (
        with_prefix_sums(
            sizes_by_key, ["key"], {"before": F.col("size")}, by=["source_key"]
        )
        .join(
            broadcast_if_small(targets.select("source_key", remainder.alias("rest"))),
            "source_key",
        )
        .filter("before + size / 2 < rest")
        .groupBy("source_key")
        .agg(F.max("key").alias("last_key"))
    )
