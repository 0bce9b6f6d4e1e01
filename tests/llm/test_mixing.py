import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from pytest import approx

from cartloom.functions.rows import create_small_dataframe
from cartloom.llm.mixing import SourceMix
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, tokens, with_clashing_columns
from tests.support import collect_sorted_rows


def reference_targets(sizes, weights, budget, max_epochs):
    """Compute per-source targets by iteratively capping sources at `max_epochs` and redistributing the excess."""
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        budget_per_weight = (budget - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        over_limit = [
            source
            for source in uncapped
            if budget_per_weight * weights[source] > max_epochs * sizes[source]
        ]
        if not over_limit:
            return capped | {
                source: budget_per_weight * weights[source] for source in uncapped
            }
        capped |= {source: max_epochs * sizes[source] for source in over_limit}
    return capped


def test_sources_reach_targets_using_full_epochs_first(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *["w " * rng.randint(1, 40) for _ in range(600)],
        "w " * 3000,
        "twin",
        "twin",
    ]
    sources = (
        ["blank"] * 3
        + rng.choices(["B", "a", "hot", "é", None], [1, 9, 20, 4, 6], k=len(texts) - 5)
        + ["a"] * 2
    )
    docs = with_clashing_columns(
        documents(spark, texts, [None, *range(len(texts) - 3), -1, -1], sources=sources)
    )
    mix = SourceMix(docs, (3, 1, 2), budget_share=1.5, max_epochs=2)

    rows_by_source = defaultdict(list)
    sizes = Counter()
    for row in mix.decisions().collect():
        rows_by_source[row.source].append(row)
    for source, text in zip(sources, texts):
        sizes[source] += len(tokens(text))
    weights = dict(zip(["B", "a", "blank", "hot", "é", None], (3, 1, 2) * 2))
    for source, target in reference_targets(
        sizes, weights, 1.5 * sizes.total(), 2
    ).items():
        rows, full_epochs = rows_by_source[source], target // max(sizes[source], 1)
        assert len(rows) == sources.count(source)
        assert (rows[0].source_size, rows[0].target) == (sizes[source], approx(target))
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        assert {row.copies for row in rows} <= {full_epochs, min(full_epochs + 1, 2)}

    mixed_df = mix.documents()
    expected_doc_epochs = [
        (row.doc_id, epoch)
        for rows in rows_by_source.values()
        for row in rows
        for epoch in range(row.copies)
    ]
    assert mixed_df.columns == [*docs.columns, "epoch"]
    assert Counter(collect_sorted_rows(mixed_df.select("doc_id", "epoch"))) == Counter(
        expected_doc_epochs
    )
    assert collect_sorted_rows(
        SourceMix(docs.repartition(5), (3, 1, 2), 1.5, 2).decisions()
    ) == collect_sorted_rows(mix.decisions())


def test_sampling_is_weighted_by_document_quality(spark):
    docs = spark.range(9000).select(
        F.col("id").alias("doc_id"),
        F.lit("w").alias("text"),
        F.lit("a").alias("source"),
    )
    quality_df = docs.filter("doc_id % 3 < 2").select(
        "doc_id", (F.col("doc_id") % 3 * 4).alias("quality")
    )
    unlisted_df = docs.limit(1000).withColumn("source", F.lit("unlisted"))
    weights = create_small_dataframe(
        spark, [("a", 1.0), ("absent", 5.0)], "source string, weight double"
    )
    sampled_df = (
        SourceMix(
            docs.union(unlisted_df), weights, budget_share=0.3, quality=quality_df
        )
        .decisions()
        .filter("copies > 0")
    )

    sampling_rates = {
        group: n / 3000
        for group, n in sampled_df.groupBy(F.col("doc_id") % 3).count().collect()
    }
    assert (
        collect_sorted_rows(sampled_df.groupBy("source").count()) == [("a", 3000)]
        and 0 not in sampling_rates
    )
    # With exponential sampling keys, quadrupling the weight raises the exclusion probability to the fourth power.
    assert 1 - sampling_rates[1] == approx((1 - sampling_rates[2]) ** 4, abs=0.04)


def test_handles_empty_input(spark):
    mix = SourceMix(documents(spark, []), (3, 1, 2))
    assert (
        mix.decisions().isEmpty()
        and mix.documents().isEmpty()
        and mix.sources().isEmpty()
    )
