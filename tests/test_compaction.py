import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from cartloom.operators import compaction
from cartloom.plans import features, ingest
from cartloom.plans.features_sql import GAP_TRAINING_ROWS
from cartloom.sources.tables import BasketTables
from tests.support import assert_same_rows, run_sql, create_indexed_df, collect_column


def test_downcasting_uses_exclusive_type_bounds(spark):
    ranges = {
        "a": [-127, 126],
        "b": [0, 127],
        "c": [-128, 0],
        "d": [0, 32767],
        "e": [0, 2**31 - 1],
        "f": [0.5, 1e300],
    }
    df = create_indexed_df(spark, **ranges, g=pa.array([None, None], pa.int32())).drop(
        "id"
    )
    types = [
        row.narrow_type
        for row in compaction.column_profile({"t": df}).orderBy("column_name").collect()
    ]
    assert types == [
        "tinyint",
        "smallint",
        "smallint",
        "int",
        "bigint",
        "float",
        "bigint",
    ]


def test_null_counts_towards_the_category_limit(spark):
    letters = list("abcdefghi")
    df = create_indexed_df(
        spark,
        nine=[*letters, "a"],
        nine_and_null=[*letters, None],
        blank=pa.nulls(10, pa.string()),
    )
    categories = compaction.categories_by_table(
        compaction.category_dictionary({"t": df})
    )
    assert categories == {"t": {"nine": letters, "blank": []}}

    encoded_df = compaction.encode(df, categories["t"])
    assert collect_column(encoded_df, "nine") == [*range(9), 0] and set(
        collect_column(encoded_df, "blank")
    ) == {-1}
    assert_same_rows(compaction.decode(encoded_df, categories["t"]), df)


def test_encode_raises_on_unknown_category(spark):
    with pytest.raises(PySparkException, match="not in its dictionary"):
        compaction.encode(
            create_indexed_df(spark, kind=["a", "new"]), {"kind": ["a"]}
        ).collect()


def test_compaction_round_trip_preserves_values(spark, odd_shop, store):
    tables = BasketTables.read(spark, odd_shop).named()
    compacted = compaction.compact_tables(tables, store)
    categories = compaction.categories_by_table(compacted.dictionary)
    assert [dtype for _, dtype in compacted.tables["basket_orders"].dtypes] == (
        ["bigint", "bigint", "tinyint", "smallint", "tinyint", "tinyint", "float"]
    )
    for name, original_df in tables.items():
        restored_df = compaction.decode(
            compacted.tables[name], categories.get(name, {})
        ).to(original_df.schema)
        assert_same_rows(restored_df, original_df, tolerance=1e-6)


def test_jobs_accept_compacted_tables_as_input(spark, odd_shop, store):
    ingest.compact_basket_tables(spark, odd_shop, store.root)
    for data_dir in (store.root, store.path(compaction.COMPACT_FOLDER)):
        assert_same_rows(
            features.gap_training_rows(spark, data_dir),
            run_sql(GAP_TRAINING_ROWS, odd_shop),
            1e-6,
        )
