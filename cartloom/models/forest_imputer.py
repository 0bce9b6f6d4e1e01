"""Random forest imputation of a numeric column from the other numeric columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.functions.columns import column, number, numeric_columns
from cartloom.models.trees import MLLIB_MAX_DEPTH, ForestRegressor
from cartloom.operators.imputation import Imputer
from cartloom.operators.sampling import SEED
from cartloom.sources.store import Store, create_scratch_folder, scratch_scope


def impute_with_forest(
    df: DataFrame,
    column_name: str,
    keys: Sequence[str] = (),
    n_trees: int = 50,
    max_depth: int = MLLIB_MAX_DEPTH,
    seed: int = SEED,
) -> DataFrame:
    """Cast `column_name` to double and impute it with a random forest on all other numeric columns, including IDs.

    The forest trains on every row with a non-null target and scores only the rest. Missing predictors are
    mean-imputed. Nothing is imputed if there are no predictors or no non-null targets. At full depth the forest's size
    scales with the input, so it is stored as a distributed table and deleted once the imputed rows are written.
    """
    if column_name not in df.columns:
        return df
    df, target = df.withColumn(column_name, number(column_name)), column(column_name)
    source_cols = [name for name in numeric_columns(df) if name != column_name]
    n_rows, n_non_null = df.agg(F.count("*"), F.count(target)).first()
    if not source_cols or n_non_null in (0, n_rows):
        return df

    predictors = [f"_predictor_{index}" for index in range(len(source_cols))]
    input_df = df.withColumns(
        {
            alias: number(name)
            for alias, name in zip(predictors, source_cols, strict=True)
        }
    )
    input_df = (
        Imputer(columns=predictors, strategy="mean")
        .fit(input_df)
        .transform(input_df)
        .fillna(0.0, predictors)
    )
    forest = ForestRegressor(
        features=predictors,
        label=column_name,
        keys=keys,
        n_trees=n_trees,
        max_depth=max_depth,
        min_leaf_rows=1,
        max_bins=32,
        features_per_split="all",
        seed=seed,
    )
    folder = create_scratch_folder(df.sparkSession)
    with scratch_scope():
        scored_df = forest.fit(input_df.filter(target.isNotNull())).transform(
            input_df.filter(target.isNull())
        )
        imputed_df = scored_df.withColumn(column_name, F.col("prediction")).select(
            *map(column, df.columns)
        )
        imputed_df = Store(df.sparkSession, folder).write("filled", imputed_df)
    return df.filter(target.isNotNull()).union(imputed_df)
