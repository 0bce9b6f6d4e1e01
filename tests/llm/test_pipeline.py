import pytest

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    generate_text,
    table,
    with_clashing_columns,
    write_folder,
)

BENCHMARK_PASSAGE = generate_text(25, 5000)
CLEAN = [generate_text(60 + seed, seed, ("ka", "ro")[seed % 2]) for seed in range(120)]
# "blorfle" is a synthetic placeholder for an insult.
TOXIC = [
    f"{generate_text(50, seed)} blorfle {generate_text(9, -seed)}"
    for seed in range(200, 230)
]
UNIDENTIFIED = [None, "", "12 34", "съешь ещё этих мягких булок " * 9]
DUPLICATES = [CLEAN[0], CLEAN[100] + " ka"]
CONTAMINATED = [
    BENCHMARK_PASSAGE,
    f"{generate_text(40, 300)} {BENCHMARK_PASSAGE} {generate_text(20_000, 301)}",
]


@pytest.fixture
def tables(spark):
    texts = [*CLEAN, *TOXIC, *UNIDENTIFIED, *DUPLICATES, *CONTAMINATED]
    langs = ["ka", "ro"] * 60 + [None] * (len(texts) - 120)
    sources = [("web", "web", "news", None)[index % 4] for index in range(len(texts))]
    docs = documents(spark, texts, langs=langs, sources=sources)
    edge_case_docs = documents(
        spark,
        [CLEAN[1], generate_text(70, 302)],
        ids=[1, None],
        langs=["ro", None],
        sources=["web", None],
    )
    return {
        "documents": with_clashing_columns(docs.union(edge_case_docs)),
        "labels": table(
            spark,
            "labels",
            [
                (doc_id, int(doc_id % 5 > 0), int(doc_id >= 120))
                for doc_id in range(140)
            ],
        ),
        "benchmark": table(spark, "benchmark", [(1, BENCHMARK_PASSAGE)]),
    }


def test_each_stage_removes_only_its_target_content(spark, tables, tmp_path, store):
    mixed_df = corpus_pipeline.run(spark, write_folder(tmp_path, **tables), store.root)

    def read_stage_texts(stage):
        stage_df = store.read(stage)
        assert stage_df.dtypes == tables["documents"].dtypes
        return sorted((row.text for row in stage_df.collect()), key=str)

    clean_texts = [*CLEAN, generate_text(70, 302)]
    assert read_stage_texts("toxicity") == sorted(
        [*clean_texts, CLEAN[1], *UNIDENTIFIED, *DUPLICATES, *CONTAMINATED], key=str
    )
    assert read_stage_texts("language_id") == sorted(
        [*clean_texts, CLEAN[1], *DUPLICATES, *CONTAMINATED]
    )
    assert read_stage_texts("near_dedup") == sorted([*clean_texts, *CONTAMINATED])
    assert read_stage_texts("decontamination") == sorted(
        [*clean_texts, CONTAMINATED[1].replace(BENCHMARK_PASSAGE, "\n")]
    )
    assert {row.text for row in mixed_df.collect()} <= set(
        read_stage_texts("decontamination")
    )
    assert {row.epoch for row in mixed_df.collect()} == {0, 1}


def test_empty_corpus_returns_empty_output(spark, tables, tmp_path):
    data_dir = write_folder(
        tmp_path, **{name: df.limit(0) for name, df in tables.items()}
    )
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
