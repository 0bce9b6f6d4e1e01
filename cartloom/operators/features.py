"""Feature engineering for users, products and (user, product) pairs.

Order lines are first reduced to totals: sums, counts and maxima that can be re-aggregated at any coarser grain. Each
step therefore uses map-side aggregation, which reduces a hot user, order or product to a few rows before it is
grouped by that key. The `summarise_*` functions turn totals into features for both batch and streaming jobs.

User and product summaries are materialized before they are joined back to the pairs. Spark can then broadcast a small
summary or split skewed partitions for a large one; it does neither for a join side ending in a multi-task aggregate.

Lines of the same pair are rarely co-located, so map-side aggregation adds more in row width than it saves in row
count. The feature matrix therefore uses it only for users who need it, and shuffles the remaining raw lines by user.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartloom.functions.arithmetic import total
from cartloom.functions.rows import union_all
from cartloom.operators.joins import in_catalog
from cartloom.operators.labels import (
    PAIR_KEYS,
    get_gap_targets,
    label_pairs,
    get_next_order_products,
)
from cartloom.sources.schemas import GAP_COLUMN
from cartloom.sources.store import materialize, materialize_all
from cartloom.sources.tables import BasketTables

USER_BASKET_FEATURES = [
    "user_total_orders",
    "user_total_items",
    "user_reorder_rate",
    "user_avg_basket_size",
]
USER_INTERVAL_FEATURES = ["mean_days_between_orders", "last_days_since_prior"]
USER_FEATURES = USER_BASKET_FEATURES + USER_INTERVAL_FEATURES

PRODUCT_SALES_FEATURES = [
    "product_orders",
    "product_users",
    "product_reorder_rate",
    "product_avg_cart_position",
]
PRODUCT_TREND_FEATURES = [
    "product_avg_order_number",
    "product_max_order_number",
    "product_trend_rate",
]
PRODUCT_FEATURES = PRODUCT_SALES_FEATURES + PRODUCT_TREND_FEATURES

PAIR_PURCHASE_FEATURES = ["up_purchase_count", "up_avg_reorder_rate"]
PAIR_RECENCY_FEATURES = ["up_last_order_number", "up_orders_since_last_purchase"]
PAIR_FEATURES = PAIR_PURCHASE_FEATURES + PAIR_RECENCY_FEATURES

DERIVED_FEATURES = [
    "log_up_purchase_count",
    "user_orders_x_up_count",
    "user_orders_x_product_orders",
]

# The order is significant: it breaks ties in correlation rankings and in pruning.
REORDER_FEATURES = (
    USER_BASKET_FEATURES + PRODUCT_FEATURES + PAIR_FEATURES + DERIVED_FEATURES
)

# Maximum number of lines per user to shuffle into a single task.
MAX_GATHERED_LINES = 100_000

_PAIR_SUMS = ["n_lines", "reordered_sum", "reordered_count"]


def user_features(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return features for each user with order lines. Omits interval features if `orders` has no gap column."""
    feature_names = (
        USER_FEATURES if GAP_COLUMN in orders.columns else USER_BASKET_FEATURES
    )
    return summarise_users(order_totals(lines, orders)).select(
        "user_id", *feature_names
    )


def product_features(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return features for each product with order lines. Omits trend features if `orders` has no `order_number`."""
    feature_names = (
        PRODUCT_FEATURES if "order_number" in orders.columns else PRODUCT_SALES_FEATURES
    )
    totals = union_all([purchase_totals(lines, orders), _orders_per_product(lines)])
    return summarise_products(totals).select("product_id", *feature_names)


def pair_features(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return features per user and purchased product. Omits recency features if `orders` has no `order_number`."""
    feature_names = (
        PAIR_FEATURES if "order_number" in orders.columns else PAIR_PURCHASE_FEATURES
    )
    users = materialize(_user_summary(lines, orders, ["user_last_order_number"]))
    return summarise_pairs(pair_totals(lines, orders), users).select(
        *PAIR_KEYS, *feature_names
    )


def feature_matrix(tables: BasketTables) -> DataFrame:
    """Return every candidate pair with its `reordered` label and the 18 reorder features."""
    lines, orders = tables.prior_lines, tables.orders
    is_duplicate = F.count("*").over(Window.partitionBy("order_id")) > 1
    baskets, labels = materialize_all(
        order_totals(lines, orders.drop(GAP_COLUMN), "left").withColumn(
            "is_repeated", is_duplicate
        ),
        _get_reordered_products(tables),
    )
    users = materialize(
        summarise_users(baskets).select(
            "user_id", *USER_BASKET_FEATURES, "user_last_order_number"
        )
    )
    regular_orders, fallback_orders = _split_orders_by_partitioning(
        orders, baskets, users
    )
    fallback_ids = fallback_orders.select(F.col("order_id").alias("spread_id"))
    fallback_lines = lines.join(
        fallback_ids, F.col("order_id").eqNullSafe(F.col("spread_id")), "left_semi"
    )
    regular_totals, fallback_totals, fallback_order_counts = materialize_all(
        # Join users and labels while the totals are still partitioned by the join keys, saving one shuffle each.
        _gathered_totals(lines, regular_orders, labels).join(users, "user_id"),
        label_pairs(purchase_totals(fallback_lines, fallback_orders), labels),
        _orders_per_product(fallback_lines),
    )
    products = materialize(
        summarise_products(
            union_all([regular_totals, fallback_totals, fallback_order_counts])
        )
    )
    pairs = _with_pair_features(
        union_all([regular_totals, fallback_totals.join(users, "user_id")])
    )
    features = _with_derived_features(pairs.join(products, "product_id"))
    return in_catalog(features, tables).select(
        *PAIR_KEYS, "reordered", *REORDER_FEATURES
    )


def attach_features(pairs: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Append user, product, pair and derived features to any DataFrame of (user, product) pairs.

    Features are null where there is no purchase history, and omitted if `orders` lacks the columns they require.
    """
    users, products = materialize_all(
        user_features(lines, orders), product_features(lines, orders)
    )
    joined = pairs
    for features, key in (
        (users, ["user_id"]),
        (products, ["product_id"]),
        (pair_features(lines, orders), PAIR_KEYS),
    ):
        joined = joined.join(features, key, "left").select(
            *joined.columns, *features.drop(*key).columns
        )
    return _with_derived_features(joined)


def purchase_share_rule(tables: BasketTables) -> DataFrame:
    """Apply the baseline classifier: score each labelled pair by purchases per order, and predict 1 above 0.5."""
    pairs = label_pairs(
        pair_totals(in_catalog(tables.prior_lines, tables), tables.orders),
        _get_reordered_products(tables),
    )
    users = materialize(
        _user_summary(tables.prior_lines, tables.orders, ["user_total_orders"])
    )
    score = F.col("n_lines") / F.col("user_total_orders")
    return pairs.join(users, "user_id").select(
        *PAIR_KEYS,
        "reordered",
        score.alias("score"),
        (score > 0.5).cast("int").alias("prediction"),
    )


def gap_training_rows(
    tables: BasketTables, users: DataFrame | None = None
) -> DataFrame:
    """Join each next order with a known gap to its `user_features`. Pass `users` to reuse stored features."""
    if users is None:
        users = materialize(user_features(tables.prior_lines, tables.orders))
    return (
        get_gap_targets(tables.orders)
        .join(users, "user_id")
        .select("order_id", "user_id", *USER_FEATURES, GAP_COLUMN)
    )


def order_totals(lines: DataFrame, orders: DataFrame, how: str = "inner") -> DataFrame:
    """Aggregate lines into totals per known order. If `how` is 'left', unknown orders are kept with a null user.

    Same-day orders are excluded from the gap sum and count.
    """
    totals = lines.groupBy("order_id").agg(
        F.count("*").alias("n_lines"), *_sum_and_count("reordered")
    )
    gap = F.col(GAP_COLUMN)
    order_metrics = {
        "n_orders": F.lit(1),
        "gap_sum": F.when(gap > 0, gap),
        "gap_count": F.when(gap > 0, 1),
        "last_gap": F.when(
            gap.isNotNull(), F.struct("order_number", "order_id", GAP_COLUMN)
        ),
        "last_order_number": F.col("order_number"),
    }
    return (
        totals.join(order_sequence(orders), "order_id", how)
        .withColumns(order_metrics)
        .drop("order_number", GAP_COLUMN)
    )


def purchase_totals(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate lines into totals per (user, product). Lines of unknown orders are grouped under a null user.

    These rows feed both pair and product features, since a product's distinct user count equals its pair count.
    """
    pairs = lines.join(order_sequence(orders), "order_id", "left").groupBy(PAIR_KEYS)
    return pairs.agg(
        F.col("user_id").isNotNull().cast("int").alias("n_users"),
        *_line_totals(F.count("*")),
    )


def pair_totals(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return `purchase_totals` for known users, with only the columns needed for pair features."""
    known_user_totals = purchase_totals(lines, orders).filter(
        F.col("user_id").isNotNull()
    )
    return known_user_totals.select(*PAIR_KEYS, *_PAIR_SUMS, "last_order_number")


def merge_totals(totals: DataFrame, keys: list[str]) -> DataFrame:
    """Roll up totals to a coarser grain or merge partial totals, using max for `last_*` columns and sum otherwise."""
    agg_funcs = {
        name: F.max if name.startswith("last_") else F.sum
        for name in totals.columns
        if name not in keys
    }
    return totals.groupBy(keys).agg(
        *[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    )


def order_sequence(orders: DataFrame) -> DataFrame:
    """Select each order's user, order number and gap. The last two are null if missing from `orders`."""
    optional = {"order_number": "int", GAP_COLUMN: "double"}
    missing = {
        name: F.lit(None).cast(dtype)
        for name, dtype in optional.items()
        if name not in orders.columns
    }
    return orders.withColumns(missing).select("order_id", "user_id", *optional)


def summarise_users(totals: DataFrame) -> DataFrame:
    """Compute user features and `user_last_order_number` from totals that count each order and its gap once.

    The mean gap ignores same-day orders. The last gap comes from the latest order with a non-null gap, chosen by
    highest order number (nulls lowest), then highest order id.
    """
    return totals.groupBy("user_id").agg(
        F.sum("n_orders").alias("user_total_orders"),
        F.sum("n_lines").alias("user_total_items"),
        _mean("reordered").alias("user_reorder_rate"),
        (F.sum("n_lines") / F.sum("n_orders")).alias("user_avg_basket_size"),
        F.coalesce(_mean("gap"), F.lit(0.0)).alias("mean_days_between_orders"),
        F.coalesce(F.max("last_gap")[GAP_COLUMN], F.lit(0.0)).alias(
            "last_days_since_prior"
        ),
        F.max("last_order_number").alias("user_last_order_number"),
    )


def summarise_products(totals: DataFrame) -> DataFrame:
    """Compute product features. `n_orders` and `n_users` must count each order and user once per product."""
    mean_number = _mean("order_number")
    max_number = F.max("last_order_number")
    return totals.groupBy("product_id").agg(
        total("n_orders").alias("product_orders"),
        total("n_users").alias("product_users"),
        _mean("reordered").alias("product_reorder_rate"),
        _mean("add_to_cart_order").alias("product_avg_cart_position"),
        mean_number.alias("product_avg_order_number"),
        max_number.alias("product_max_order_number"),
        F.when(max_number == 0, 0.0)
        .otherwise(F.try_divide(mean_number, max_number))
        .alias("product_trend_rate"),
    )


def summarise_pairs(totals: DataFrame, users: DataFrame) -> DataFrame:
    """Join pair totals to `users` and add the pair features. `users` must include `user_last_order_number`."""
    return _with_pair_features(totals.join(users, "user_id"))


def _with_pair_features(totals: DataFrame) -> DataFrame:
    orders_since = F.coalesce(
        F.col("user_last_order_number") - F.col("last_order_number"), F.lit(0)
    )
    return totals.withColumns(
        {
            "up_purchase_count": F.col("n_lines"),
            "up_avg_reorder_rate": F.try_divide("reordered_sum", "reordered_count"),
            "up_last_order_number": F.col("last_order_number"),
            "up_orders_since_last_purchase": orders_since,
        }
    )


def _user_summary(lines: DataFrame, orders: DataFrame, columns: list[str]) -> DataFrame:
    return summarise_users(order_totals(lines, orders)).select("user_id", *columns)


def _get_reordered_products(tables: BasketTables) -> DataFrame:
    return get_next_order_products(
        tables.train_lines.filter("reordered = 1"), tables.orders
    )


def _split_orders_by_partitioning(
    orders: DataFrame, baskets: DataFrame, users: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split orders into regular (lines partitioned by user) and fallback (partitioned by pair). No user is in both.

    The fallback covers unknown users, users with too many lines for one task, and users with a duplicated order id:
    a product's distinct order count is additive across users only if no two of them share an order.
    """
    hot_users = users.filter(F.col("user_total_items") > MAX_GATHERED_LINES)
    fallback_users = materialize(
        hot_users.select("user_id")
        .union(baskets.filter("is_repeated").select("user_id"))
        .distinct()
    )
    has_user = F.col("user_id").isNotNull()
    regular = (
        order_sequence(orders)
        .filter(has_user)
        .join(fallback_users, "user_id", "left_anti")
    )
    fallback = baskets.filter(~has_user).unionByName(
        baskets.join(fallback_users, "user_id", "left_semi")
    )
    return regular, materialize(
        fallback.select(
            "order_id", "user_id", F.col("last_order_number").alias("order_number")
        )
    )


def _gathered_totals(
    lines: DataFrame, orders: DataFrame, labels: DataFrame
) -> DataFrame:
    """Compute `purchase_totals` for `orders`, plus each pair's label and distinct order count, in one shuffle by user.

    Labels are unioned with the lines as rows with a null `order_id`, so they share that shuffle.
    """
    combined = union_all([lines.join(orders, "order_id"), labels.select(PAIR_KEYS)])
    sort_keys = ["product_id", "order_id"]
    user_window = Window.partitionBy("user_id").orderBy(sort_keys)
    same_product, same_order = (
        F.lag(name).over(user_window).eqNullSafe(F.col(name)) for name in sort_keys
    )
    pairs = combined.withColumn(
        "new_order", F.when(~(same_product & same_order), F.col("order_id"))
    ).groupBy(PAIR_KEYS)
    totals = pairs.agg(
        F.lit(1).alias("n_users"),
        F.count("new_order").alias("n_orders"),
        *_line_totals(F.count("order_id")),
        F.max(F.col("order_id").isNull().cast("int")).alias("reordered"),
    )
    return totals.filter(F.col("n_lines") > 0)


def _line_totals(n_lines: Column) -> list[Column]:
    return [
        n_lines.alias("n_lines"),
        *_sum_and_count("reordered"),
        *_sum_and_count("add_to_cart_order"),
        *_sum_and_count("order_number"),
        F.max("order_number").alias("last_order_number"),
    ]


def _orders_per_product(lines: DataFrame) -> DataFrame:
    return lines.groupBy("product_id").agg(
        F.count_distinct("order_id").alias("n_orders")
    )


def _with_derived_features(pairs: DataFrame) -> DataFrame:
    return pairs.withColumns(
        {
            "log_up_purchase_count": F.log1p("up_purchase_count"),
            "user_orders_x_up_count": F.col("user_total_orders")
            * F.col("up_purchase_count"),
            "user_orders_x_product_orders": F.col("user_total_orders")
            * F.col("product_orders"),
        }
    )


def _sum_and_count(name: str) -> list[Column]:
    return [F.sum(name).alias(f"{name}_sum"), F.count(name).alias(f"{name}_count")]


def _mean(name: str) -> Column:
    return F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count"))
