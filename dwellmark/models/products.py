"""Product models: per-user recommendations and embeddings for similar-product lookup.

Both are trained on product-to-product transitions within category sessions. The number of transitions
is linear in the number of events, whereas all product pairs of a session would be quadratic.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    inline,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    sqrt,
    struct,
    transform,
    when,
)

from dwellmark.columns import (
    CATEGORY_KEYS,
    GAP_SECONDS,
    PRODUCT_KEYS,
    SESSION_START_COL,
    EVENT_TS_COL,
)
from dwellmark.functions.times import HOUR, floor_to_multiple, date_to_epoch_seconds
from dwellmark.operators.order_statistics import TOP_N, with_row_number
from dwellmark.operators.partitioning import repartition_by_hash
from dwellmark.operators.sequences import with_neighbour
from dwellmark.operators.sessions import FIRST
from dwellmark.reports.behaviour import ITEM, session_products
from dwellmark.sources.scratch import materialize

# A user's category affinity is smoothed towards the shop-wide distribution, with a prior of this many seen products.
_PRIOR_PRODUCTS = 5

# Smoothing term: with this many outgoing transitions, a product's transition probabilities are shrunk by half.
_PRIOR_TRANSITIONS = 10

# Transition probability above this threshold is a direct weight on the target product. Probabilities sum to less
# than 1, so a product has fewer than 1 / _DIFFUSE_THRESHOLD direct weights. The remainder goes to a product pool.
_DIFFUSE_THRESHOLD = 0.025

_POOL_KEYS = ("category", "pool")

# Candidates are shuffled as these numeric columns. Category and pool totals come from other rows of the same user.
_ITEM_COLUMNS = ("category_no", "pool_no", "item_no", "users")

# Page size for lookups in the popularity rankings.
_PAGE_PRODUCTS = 16

# Each task scores the candidates generated from roughly this many seen products.
_SEEN_PER_TASK = 50_000


def count_product_transitions(events: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """Count the distinct ``users`` who went directly from ``product`` to ``next_product`` in the same category.

    Counting users rather than transitions keeps bots and shared accounts from dominating the result.
    """
    return (
        with_neighbour(
            events.filter(col("product").isNotNull()),
            CATEGORY_KEYS,
            ["product"],
            "next",
            gap,
        )
        .filter(col("next.product") != col("product"))
        .groupBy(*ITEM, col("next.product").alias("next_product"))
        .agg(count_distinct("user_id").alias("users"))
    )


def recommend_products(
    events: DataFrame, cutoff: dt.date, top_n: int = TOP_N, gap: int = GAP_SECONDS
) -> DataFrame:
    """Recommend ``top_n`` unseen products per user (fewer only if none remain) from product events before ``cutoff``.

    The score is the user's category affinity times the product's share of the category, plus the transition
    probabilities from the products the user has seen. Every transition contributes, but the model stays small:
    only high-probability transitions are stored individually. The rest are aggregated into *pools* (products
    with the same most common predecessor), and a pool's weight is distributed by popularity.

    The result is the exact top N over the whole catalogue, although only a subset is scored. Every product with
    a direct weight is a candidate. The others rank by popularity within their pool, their category or the shop.
    If a user has seen ``n`` products of such a ranking, its first ``top_n + n`` contain the best unseen ones.

    Candidates far outnumber the events, so they are shuffled only once, by user, with numeric IDs instead of names.
    """
    history = events.filter(col(EVENT_TS_COL) < date_to_epoch_seconds(cutoff))
    seen = materialize(history.select(*PRODUCT_KEYS).distinct(), "seen")
    transitions = materialize(count_product_transitions(history, gap), "moves")
    items = materialize(_compute_popularity(seen, transitions), "popularity")
    scoring_inputs = _build_scoring_inputs(
        seen, items, *_build_transition_model(transitions, items), top_n
    )

    category_window = Window.partitionBy("user_id", "category_no")
    pool_window = Window.partitionBy("user_id", "category_no", "pool_no")
    category_share = col("category_users") / items.agg(F.sum("users")).scalar()
    category_affinity = col("seen_in_category") + _PRIOR_PRODUCTS * category_share
    affinity_score = category_affinity * (col("users") / col("category_users"))
    pool_score = coalesce(col("flow") * (col("users") / col("pool_users")), lit(0))
    rank_window = Window.partitionBy("user_id").orderBy(desc("score"), "item_no")
    return (
        repartition_by_hash(
            scoring_inputs, "user_id", at_least=seen.count() // _SEEN_PER_TASK
        )
        .groupBy("user_id", *_ITEM_COLUMNS)
        .agg(
            F.sum("pull").alias("pull"),
            count("is_seen").alias("seen"),
            *(
                F.max(name).alias(name)
                for name in ("flow", "pool_users", "category_users")
            ),
        )
        .withColumns(
            {name: F.max(name).over(pool_window) for name in ("flow", "pool_users")}
        )
        .withColumn("category_users", F.max("category_users").over(category_window))
        .withColumn("seen_in_category", F.sum("seen").over(category_window))
        .filter((col("seen") == 0) & col("item_no").isNotNull())
        .select(
            "user_id",
            "item_no",
            F.round(affinity_score + coalesce("pull", lit(0)) + pool_score, 12).alias(
                "score"
            ),
        )
        .withColumn("item_rank", row_number().over(rank_window))
        .filter(col("item_rank") <= top_n)
        .join(items.select("item_no", *ITEM), "item_no")
        .select("user_id", "item_rank", *ITEM, "score")
    )


def _build_scoring_inputs(
    seen: DataFrame,
    items: DataFrame,
    direct_weights: DataFrame,
    pool_weights: DataFrame,
    top_n: int,
) -> DataFrame:
    """Union each user's seen products (``is_seen``), candidates (with any ``pull``) and pool weights (``flow``)."""
    item_ids = items.select(*ITEM, *_ITEM_COLUMNS)
    source_ids = items.select(*ITEM, col("item_no").alias("source_no"))
    direct_weights = (
        direct_weights.join(source_ids, list(ITEM))
        .drop("product")
        .withColumnRenamed("next_product", "product")
    )
    direct_weights = materialize(
        direct_weights.join(item_ids, list(ITEM)).drop(*ITEM), "pulls"
    )
    pool_ids = items.select(
        *_POOL_KEYS, "category_no", "pool_no", "pool_users"
    ).distinct()
    pool_weights = materialize(
        pool_weights.join(source_ids, list(ITEM))
        .join(pool_ids, list(_POOL_KEYS))
        .drop(*ITEM, "pool"),
        "flows",
    )

    seen_items = seen.join(
        items.select(*ITEM, *_ITEM_COLUMNS, "category_users"), list(ITEM)
    ).drop(*ITEM)
    seen_items = materialize(
        repartition_by_hash(seen_items, "user_id", "category_no").sortWithinPartitions(
            "user_id", "item_no"
        ),
        "known",
    )
    user_sources = seen_items.select("user_id", col("item_no").alias("source_no"))
    user_categories = seen_items.groupBy("user_id", "category_no").agg(
        count("*").alias("seen")
    )
    user_totals = user_categories.groupBy("user_id").agg(F.sum("seen").alias("seen"))
    user_pools = repartition_by_hash(user_sources, "user_id").join(
        pool_weights, "source_no"
    )
    user_pools = user_pools.groupBy(
        "user_id", "category_no", "pool_no", "pool_users", "pool_size"
    )
    user_pools = user_pools.agg(
        F.sum("flow").alias("flow"), F.sum("member").alias("seen")
    )
    user_pools = materialize(user_pools.filter(col("flow") > 0), "pools")

    def get_top_items(
        user_groups: DataFrame,
        limit: Column,
        keys: Sequence[str],
        rank_col: str,
        *extra_cols: str,
    ) -> DataFrame:
        pages = items.groupBy(*keys, ceil(col(rank_col) / _PAGE_PRODUCTS).alias("page"))
        pages = materialize(
            pages.agg(
                collect_list(struct(rank_col, *_ITEM_COLUMNS, *extra_cols)).alias(
                    "products"
                )
            ),
            "pages",
        )
        return (
            user_groups.select("user_id", *keys, limit.alias("length"))
            .withColumn(
                "page", explode(sequence(lit(1), ceil(col("length") / _PAGE_PRODUCTS)))
            )
            .join(pages, [*keys, "page"])
            .select("user_id", "length", inline("products"))
            .filter(col(rank_col) <= col("length"))
            .select("user_id", *_ITEM_COLUMNS, *extra_cols)
        )

    max_rank = col("seen") + top_n
    # Only the shop-wide ranking yields candidates from categories in which the user has seen no products.
    return (
        get_top_items(user_totals, max_rank, [], "shop_place", "category_users")
        .unionByName(
            get_top_items(user_categories, max_rank, ["category_no"], "category_place"),
            allowMissingColumns=True,
        )
        .unionByName(
            get_top_items(
                user_pools, least(max_rank, "pool_size"), ["pool_no"], "pool_place"
            ),
            allowMissingColumns=True,
        )
        .unionByName(
            user_sources.join(direct_weights, "source_no").drop("source_no"),
            allowMissingColumns=True,
        )
        .unionByName(user_pools.drop("pool_size", "seen"), allowMissingColumns=True)
        .unionByName(
            seen_items.withColumn("is_seen", lit(True)), allowMissingColumns=True
        )
    )


def _compute_popularity(seen: DataFrame, transitions: DataFrame) -> DataFrame:
    """Return each product's ``pool``, its pool, category and shop ranks, and product, pool and category user totals.

    Product IDs are assigned in name order. A category or pool takes the ID of its first product.
    """
    top_predecessors = transitions.groupBy("category", "next_product").agg(
        F.max(struct("users", "product"))["product"]
    )
    items = (
        seen.groupBy(*ITEM)
        .agg(count("*").alias("users"))
        .join(top_predecessors.toDF(*ITEM, "pool"), list(ITEM), "left")
    )
    items = materialize(
        items.withColumn("pool", coalesce("pool", lit(""))), "audiences"
    )
    # Generated IDs can change when a task is retried, so materialize them to keep them stable.
    items = materialize(
        items.orderBy(*ITEM).withColumn("item_no", monotonically_increasing_id()),
        "numbered",
    )
    total_users = F.sum("users")
    min_item_id = F.min("item_no")
    categories = items.groupBy("category").agg(
        total_users.alias("category_users"), min_item_id.alias("category_no")
    )
    pools = items.groupBy(*_POOL_KEYS)
    pools = pools.agg(
        total_users.alias("pool_users"),
        min_item_id.alias("pool_no"),
        count("*").alias("pool_size"),
    )
    ranked = items
    for keys, rank_col in (
        ([], "shop_place"),
        (["category"], "category_place"),
        (_POOL_KEYS, "pool_place"),
    ):
        ranked = ranked.join(
            with_row_number(items, keys, "users", ITEM, rank_col).select(
                *ITEM, rank_col
            ),
            list(ITEM),
        )
    return ranked.join(categories, "category").join(pools, list(_POOL_KEYS))


def _build_transition_model(
    transitions: DataFrame, items: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split each product's transition probabilities into direct weights (``pull``) and pool weights (``flow``).

    A product contributes to at most two pools. Transitions into the pool named after it count towards that pool.
    All others count towards the pool it is a ``member`` of, whose products share its most common predecessor.
    """
    item_pools = items.select(*ITEM, "pool")
    outgoing_totals = transitions.groupBy(*ITEM).agg(F.sum("users").alias("leaving"))
    probability = col("users") / (col("leaving") + _PRIOR_TRANSITIONS)
    with_totals = transitions.join(outgoing_totals, list(ITEM))
    direct_weights = with_totals.filter(probability > _DIFFUSE_THRESHOLD).select(
        *ITEM, "next_product", (probability - _DIFFUSE_THRESHOLD).alias("pull")
    )

    next_pools = item_pools.toDF("category", "next_product", "next_pool")
    with_pools = with_totals.join(item_pools, list(ITEM)).join(
        next_pools, ["category", "next_product"]
    )
    diffuse_weight = least(probability, lit(_DIFFUSE_THRESHOLD))
    pool = when(col("next_pool") == col("product"), col("next_pool")).otherwise(
        col("pool")
    )
    pool_weights = (
        with_pools.select(
            *ITEM,
            pool.alias("pool"),
            diffuse_weight.alias("flow"),
            lit(0).alias("member"),
        )
        .union(item_pools.select("*", lit(0.0), lit(1)))
        .groupBy(*ITEM, "pool")
        .agg(F.sum("flow").alias("flow"), F.sum("member").alias("member"))
        .join(items.select(*_POOL_KEYS, "pool_size").distinct(), list(_POOL_KEYS))
    )
    return direct_weights, pool_weights


def embed_products(
    events: DataFrame,
    size: int = 32,
    min_sessions: int = 5,
    iterations: int = 4,
    gap: int = GAP_SECONDS,
) -> DataFrame:
    """Compute an L2-normalized ``embedding`` for each product that appears in at least ``min_sessions`` sessions.

    Each product is initialized with a random vector. Every iteration moves it towards the vectors
    of the products viewed immediately before or after it in a session (Chen et al., "Fast and
    Accurate Network Embeddings via Very Sparse Random Projection"). Products with similar neighbours
    get similar embeddings.
    """
    dimensions = [f"axis_{index}" for index in range(size)]
    viewed = session_products(events, gap).filter(col("product").isNotNull())
    with_next = _with_next_product(viewed)
    transitions = materialize(
        with_next.groupBy(*ITEM, "target").agg(count("*").alias("weight")),
        "successions",
    )
    products = transitions.groupBy(*ITEM).agg(F.sum("weight").alias("session_count"))

    forward_edges = transitions.filter(col("target").isNotNull())
    reverse_edges = forward_edges.select("category", "target", "product", "weight")
    edges = forward_edges.union(reverse_edges).union(
        products.select(*ITEM, "product", sqrt("session_count"))
    )
    edges = materialize(edges, "links")

    norm = expr(f"sqrt({' + '.join(f'{dim} * {dim}' for dim in dimensions)}) AS length")
    weighted_sums = [
        expr(f"sum(weight / length * {dim}) AS {dim}") for dim in dimensions
    ]
    init_exprs = (
        f"xxhash64(category, product, '{dim}') / pow(2, 63) AS {dim}"
        for dim in dimensions
    )
    vectors = products.selectExpr(*ITEM, *init_exprs)
    for _ in range(iterations):
        edge_vectors = vectors.select("*", norm).join(edges, list(ITEM))
        vectors = edge_vectors.groupBy("category", col("target").alias("product")).agg(
            *weighted_sums
        )
    embedding = transform(
        array(*dimensions), lambda value: value / col("length")
    ).alias("embedding")
    frequent_products = products.filter(col("session_count") >= min_sessions)
    return frequent_products.join(vectors.select("*", norm), list(ITEM)).select(
        *ITEM, "session_count", embedding
    )


def _with_next_product(viewed: DataFrame) -> DataFrame:
    """Add a ``target`` column with the next product viewed in the same session.

    Sessions are sorted in hourly buckets. Only the first and last product of each bucket are sorted across buckets.
    """
    session_keys = [*CATEGORY_KEYS, SESSION_START_COL]
    order_cols = [FIRST, "product"]
    hour_window = Window.partitionBy(*session_keys, "hour").orderBy(*order_cols)
    is_interior = (
        lag("product").over(hour_window).isNotNull() & col("target").isNotNull()
    )
    return (
        viewed.withColumn("hour", floor_to_multiple(FIRST, HOUR))
        .withColumn("target", lead("product").over(hour_window))
        .withColumn("hour", when(is_interior, col("hour")))
        .withColumn("target", coalesce("target", lead("product").over(hour_window)))
    )
