"""Jobs that sample, split, weight and scale rows."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.operators import sampling
from cartloom.operators.labels import PAIR_KEYS
from cartloom.operators.scaling import METHODS, Scaler
from cartloom.plans.features import reorder_labels, user_features, user_product_features
from cartloom.plans.workspace import Settings
from cartloom.sources.schemas import GAP_COLUMN
from cartloom.sources.store import Store, materialize
from cartloom.sources.tables import BasketTables

SAMPLE_PAIRS = 5000


def sample_labelled_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of exactly 5,000 labelled pairs."""
    return sampling.sample_rows(
        materialize(reorder_labels(spark, data_dir)), SAMPLE_PAIRS, PAIR_KEYS
    )


def user_holdout_split(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Split orders into 'train' and 'test' by user, holding out 25% of users with all their orders."""
    config = Settings(**settings)
    orders = BasketTables.read(spark, data_dir).orders
    return sampling.holdout_split(
        orders.select("order_id", "user_id"), config.test_share, config.seed
    )


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add class weights to the labelled pairs so that the minority (reordered) class has equal total weight."""
    pairs = materialize(reorder_labels(spark, data_dir))
    weights = sampling.balanced_weights(sampling.class_counts(pairs, "reordered"))
    return pairs.withColumn("class_weight", sampling.class_weight(weights, "reordered"))


def scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the user features to mean 0 and population standard deviation 1."""
    users = materialize(user_features(spark, data_dir))
    return Scaler(method="standard", excluded=["user_id"]).fit(users).transform(users)


def scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the user-product features to the range [0, 1]."""
    pairs = materialize(user_product_features(spark, data_dir))
    return Scaler(method="minmax", excluded=PAIR_KEYS).fit(pairs).transform(pairs)


def apply_fitted_scaler(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit both scalers on prior orders' order number and gap, then save, reload and apply them to all other orders."""
    orders = BasketTables.read(spark, data_dir).orders
    input_cols = {"number": "order_number", "gap": GAP_COLUMN}
    cols_to_scale = {
        f"{prefix}_{method}": F.col(name)
        for prefix, name in input_cols.items()
        for method in METHODS
    }
    orders, is_prior = orders.withColumns(cols_to_scale), F.col("eval_set").eqNullSafe(
        "prior"
    )
    scalers = [
        Scaler(method=method, columns=[f"{prefix}_{method}" for prefix in input_cols])
        for method in METHODS
    ]

    store = Store(spark, output_dir)
    store.save_model(
        "models/order_scalers",
        PipelineModel([scaler.fit(orders.filter(is_prior)) for scaler in scalers]),
    )
    return (
        store.load_model("models/order_scalers")
        .transform(orders.filter(~is_prior))
        .select("order_id", *cols_to_scale)
    )
