"""Top-k product retrieval per user, without materializing the user-product cross join.

Products are partitioned into size-bounded blocks, and each pass broadcasts a bounded number of
them. Users are partitioned into as many tasks as the workload needs. Each task loads the blocks one
at a time and keeps a running top-k list per user in memory. The k-th score is a threshold (`floor`)
that later products must reach, so most blocks leave most lists unchanged. If the catalog does not
fit in one pass, lists and thresholds are updated after exponentially growing waves of passes, so
shuffle volume is O(users * log(catalog size)). For dot-product scoring, products are sorted by
descending norm, and a user skips any block whose norms are too small to reach the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoprec.functions.entries import collect_in_order, make_entry
from shoprec.functions.matrices import FLOAT_BYTES
from shoprec.functions.numbers import dot
from shoprec.models.model import Model
from shoprec.models.running_lists import NORM_TOLERANCE_FACTOR, Ranker, rank_blocks
from shoprec.models.scorers import Scorer
from shoprec.models.shortlist import BlockRanker, CandidateRanker
from shoprec.operators.reviews import select_distinct_pairs
from shoprec.scaling import limits
from shoprec.scaling.ordering import with_global_row_number, select_top_k_per_group
from shoprec.scaling.scratch import checkpoint, materialize, new_scratch_path
from shoprec.scaling.skew import skew_aware_join
from shoprec.session import run_in_parallel

RECOMMENDATIONS_TYPE = "array<struct<item_idx:bigint,parent_asin:string,score:double>>"
USER_COLUMNS = ["user_idx", "user_id"]
ITEM_COLUMNS = ["item_idx", "parent_asin", "vector"]
NO_THRESHOLD = float("-inf")
# Approximate cost of scoring one pair exactly, relative to screening one pair.
EXACT_PAIR_COST = 16
BLOCKS_PER_PASS = 16
# Each wave multiplies the cumulative number of processed blocks by this factor.
WAVE_GROWTH_FACTOR = 8
# Maximum number of blocks held in driver memory at once before being broadcast.
MAX_CONCURRENT_BLOCKS = 4


def recommend(
    model: Model,
    k: int | Column,
    exclude: DataFrame | None = None,
    ties: str = "item_idx",
) -> DataFrame:
    """Return the exact top `k` `recommendations` (item_idx, parent_asin, score) for each user.

    Rows are keyed by user_idx and user_id. `k` may be a column of `model.users`. The
    (user_id, parent_asin) pairs in `exclude` are never recommended. `ties` names the tie-breaker
    column, either item_idx or parent_asin.
    """
    return search(model, k, BlockRanker, exclude, ties)


def search(
    model: Model,
    k: int | Column,
    ranker: Ranker,
    exclude: DataFrame | None = None,
    ties: str = "item_idx",
    user_extras: Sequence[str] = (),
    item_extras: Sequence[str] = (),
    n_pairs: int | None = None,
) -> DataFrame:
    """Like `recommend`, but restricted to the pairs that `ranker` considers.

    The `user_extras` and `item_extras` columns are passed through to the ranker. Tasks are sized
    for screening `n_pairs` pairs, which defaults to the number of user-product pairs in one pass.
    """
    spark = model.users.sparkSession
    scorer = model.scorer
    k_col = F.lit(k).cast("int").alias("k")
    users = model.users.select(*USER_COLUMNS, "vector", k_col, *user_extras)
    (items, n_blocks, items_per_pass), (n_users, max_k) = run_in_parallel(
        spark,
        partial(
            _partition_into_blocks,
            model.items.select(*ITEM_COLUMNS, *item_extras),
            scorer,
        ),
        users.agg(F.count("*"), F.max("k")).first,
    )
    if n_blocks == 0 or n_users == 0:
        empty = F.array().cast(RECOMMENDATIONS_TYPE)
        return users.select(*USER_COLUMNS, empty.alias("recommendations"))
    n_tasks = estimate_task_count(
        spark, n_users * items_per_pass if n_pairs is None else n_pairs, scorer
    )
    excluded = None if exclude is None else _excluded_pairs(exclude, items)

    active_users = _prepare_first_pass_users(users, excluded).repartition(
        n_tasks, "user_idx"
    )
    rank = partial(_rank_blocks, ranker, scorer, ties)
    wave = range(min(BLOCKS_PER_PASS, n_blocks))
    top_k = rank(active_users, _broadcast_blocks(items, wave))
    while wave := range(wave.stop, min(WAVE_GROWTH_FACTOR * wave.stop, n_blocks)):
        top_k = materialize(top_k, "running-lists")
        max_norm = (
            items.filter(F.col("block") >= wave.start).agg(F.max("length")).first()[0]
        )
        active_users = _prepare_later_pass_users(users, top_k, excluded).filter(
            _can_reach_threshold(scorer, max_norm)
        )
        active_users = checkpoint(active_users.repartition(n_tasks, "user_idx"))
        if active_users.isEmpty():
            break
        new_entries = entries(_rank_wave(active_users, items, wave, rank))
        if excluded is not None:
            new_entries = new_entries.join(
                excluded, ["user_id", "item_idx"], "left_anti"
            )
        top_k = _merge(users, entries(top_k).unionByName(new_entries), max_k, ties)
    return top_k


def estimate_task_count(spark: SparkSession, n_pairs: int, scorer: Scorer) -> int:
    """Return a task count that bounds the work per task and uses every core."""
    min_tasks = math.ceil(
        n_pairs * scorer.pair_cost / limits.MAX_PAIRS_PER_TASK.of(spark)
    )
    return max(min_tasks, spark.sparkContext.defaultParallelism)


def block_capacity(items: DataFrame) -> tuple[int, int]:
    """Return the product count and the number of products guaranteed to fit in one block."""
    row_bytes = FLOAT_BYTES * F.size("vector") + F.octet_length("parent_asin") + 16
    n_items, max_row_bytes = items.agg(F.count("*"), F.max(row_bytes)).first()
    return n_items, max(
        1, limits.VECTOR_BLOCK_BYTES.of(items.sparkSession) // (max_row_bytes or 1)
    )


def recommendation_schema(users: DataFrame) -> StructType:
    """Return the schema of the recommendation lists for `users`."""
    recommendations = F.lit(None).cast(RECOMMENDATIONS_TYPE).alias("recommendations")
    return users.select(*USER_COLUMNS, recommendations).schema.toNullable()


def entries(top_k: DataFrame) -> DataFrame:
    """Explode recommendation lists into (user_idx, user_id, item_idx, parent_asin, score) rows."""
    return top_k.select(*USER_COLUMNS, F.inline("recommendations"))


def _l2_norm(vector: str) -> Column:
    return F.sqrt(dot(F.col(vector), F.col(vector)))


def _partition_into_blocks(
    items: DataFrame, scorer: Scorer
) -> tuple[DataFrame, int, int]:
    """Return the products with a `block` column, the block count and the max products per pass."""
    n_items, block_size = block_capacity(items)
    if n_items <= block_size:
        return items.withColumn("block", F.lit(0)), min(n_items, 1), n_items
    # If norms do not bound scores, hash order makes early thresholds representative of the catalog.
    order = F.desc("length") if scorer.bounded_by_lengths else F.xxhash64("item_idx")
    with_norms = items.withColumn("length", _l2_norm("vector"))
    numbered = with_global_row_number(with_norms, [order, F.asc("item_idx")], "place")
    block = F.floor(F.col("place") / block_size).cast("int")
    blocked_items = materialize(
        numbered.withColumn("block", block).drop("place"), "product-blocks"
    )
    return (
        blocked_items,
        math.ceil(n_items / block_size),
        min(n_items, BLOCKS_PER_PASS * block_size),
    )


def _broadcast_blocks(items: DataFrame, block_ids: range) -> list[Broadcast]:
    spark, blocks = items.sparkSession, []

    def fetch_block(block_id: int) -> pa.Table:
        return items.filter(F.col("block") == block_id).drop("block").toArrow()

    for start in range(0, len(block_ids), MAX_CONCURRENT_BLOCKS):
        fetches = (
            partial(fetch_block, block_id)
            for block_id in block_ids[start : start + MAX_CONCURRENT_BLOCKS]
        )
        blocks += map(spark.sparkContext.broadcast, run_in_parallel(spark, *fetches))
    return blocks


def _excluded_pairs(exclude: DataFrame, items: DataFrame) -> DataFrame:
    item_lookup = items.select("parent_asin", "item_idx", "block")
    matched = skew_aware_join(
        select_distinct_pairs(exclude), item_lookup, "parent_asin", traffic=exclude
    )
    return materialize(matched.drop("parent_asin"), "excluded")


def _prepare_first_pass_users(
    users: DataFrame, excluded: DataFrame | None
) -> DataFrame:
    """Add a `floor` of -inf and each user's `excluded` products within the first pass."""
    users = users.withColumn("floor", F.lit(NO_THRESHOLD))
    if excluded is None:
        return users
    by_user = excluded.filter(F.col("block") < BLOCKS_PER_PASS).groupBy("user_id")
    return users.join(
        by_user.agg(F.collect_list("item_idx").alias("excluded")), "user_id", "left"
    )


def _prepare_later_pass_users(
    users: DataFrame, top_k: DataFrame, excluded: DataFrame | None
) -> DataFrame:
    """Add `floor` and `length`, and increase `k` by the user's maximum exclusions in any pass."""
    scores = F.col("recommendations.score")
    list_stats = top_k.select(
        *USER_COLUMNS, F.size(scores).alias("n"), F.array_min(scores).alias("last")
    )
    kth_score = F.when(F.col("n") == F.col("k"), F.col("last"))
    pruning_cols = {
        "floor": F.coalesce(kth_score, F.lit(NO_THRESHOLD)),
        "length": _l2_norm("vector"),
    }
    active_users = (
        users.filter("k > 0").join(list_stats, USER_COLUMNS).withColumns(pruning_cols)
    )
    if excluded is not None:
        counts = excluded.groupBy(
            "user_id", F.floor(F.col("block") / BLOCKS_PER_PASS)
        ).count()
        max_exclusions = counts.groupBy("user_id").agg(F.max("count").alias("spare"))
        padded_k = F.expr("int(least(k + coalesce(spare, 0), 2147483647))")
        active_users = active_users.join(max_exclusions, "user_id", "left").withColumn(
            "k", padded_k
        )
    return active_users.select(*users.columns, *pruning_cols)


def _can_reach_threshold(scorer: Scorer, max_norm: float) -> Column:
    upper_bound = F.col("length") * (max_norm * NORM_TOLERANCE_FACTOR)
    return upper_bound >= F.col("floor") if scorer.bounded_by_lengths else F.lit(True)


def _rank_blocks(
    ranker: Ranker,
    scorer: Scorer,
    ties: str,
    active_users: DataFrame,
    blocks: list[Broadcast],
) -> DataFrame:
    rank_partition = partial(rank_blocks, blocks, ranker, scorer, ties, USER_COLUMNS)
    return active_users.mapInArrow(rank_partition, recommendation_schema(active_users))


def _rank_wave(
    active_users: DataFrame, items: DataFrame, wave: range, rank: Callable
) -> DataFrame:
    """Run each pass of a wave and return the candidates that reach the users' thresholds.

    Each pass's broadcasts are destroyed before the next pass starts.
    """
    spark = active_users.sparkSession
    scratch_dir = new_scratch_path(spark, "gains")
    for start in range(0, len(wave), BLOCKS_PER_PASS):
        blocks = _broadcast_blocks(items, wave[start : start + BLOCKS_PER_PASS])
        rank(active_users, blocks).filter("size(recommendations) > 0").write.parquet(
            f"{scratch_dir}/{start}"
        )
        for block in blocks:
            block.destroy()
    return spark.read.schema(recommendation_schema(active_users)).parquet(
        scratch_dir, recursiveFileLookup=True
    )


def _merge(users: DataFrame, candidates: DataFrame, max_k: int, ties: str) -> DataFrame:
    """Merge candidates into one top-k list per user.

    The constant limit `max_k` lets each task prune its candidates before the shuffle.
    """
    ranked = select_top_k_per_group(
        candidates, USER_COLUMNS, [F.desc("score"), F.asc(ties)], max_k
    )
    sorted_entries = collect_in_order(
        F.col("position"), F.struct("item_idx", "parent_asin", "score")
    )
    top_k = ranked.groupBy(*USER_COLUMNS).agg(sorted_entries.alias("best"))
    truncated = F.slice(F.coalesce("best", F.array()), 1, F.greatest("k", F.lit(0)))
    return users.join(top_k, USER_COLUMNS, "left").select(
        *USER_COLUMNS, truncated.alias("recommendations")
    )


def recommend_from_candidates(
    model: Model, candidate_lists: DataFrame, k: int
) -> DataFrame:
    """Like `recommend`, but restrict each user_idx to the item_idx values in its `candidates`.

    Product blocks are broadcast to the user partitions, so no vector is copied per candidate.
    """
    candidate_lists = materialize(candidate_lists, "offers")
    n_pairs = EXACT_PAIR_COST * (
        candidate_lists.agg(F.sum(F.array_size("candidates"))).first()[0] or 0
    )
    candidate_model = replace(
        model, users=model.users.join(candidate_lists.hint("merge"), "user_idx")
    )
    return search(
        candidate_model, k, CandidateRanker, user_extras=["candidates"], n_pairs=n_pairs
    )


def rerank(model: Model, candidates: DataFrame, k: int) -> DataFrame:
    """Score short per-user lists of (user_idx, item_idx) rows and keep each user's top `k`.

    Adds user_id, parent_asin, score and position. Indices missing from the model are dropped.
    """
    candidate_lists = candidates.groupBy("user_idx").agg(
        F.collect_list("item_idx").alias("candidates")
    )
    top_entries = entries(recommend_from_candidates(model, candidate_lists, k)).hint(
        "shuffle_hash"
    )
    scored = candidates.join(top_entries, ["item_idx", "user_idx"])
    return select_top_k_per_group(
        scored, ["user_idx"], [F.desc("score"), F.asc("item_idx")], k
    )


def explode_recommendations(top_k: DataFrame) -> DataFrame:
    """Explode recommendation lists into (user_id, position, parent_asin, score) rows."""
    exploded = top_k.select("user_id", F.posexplode("recommendations"))
    position = (F.col("pos") + 1).alias("position")
    return exploded.select("user_id", position, "col.parent_asin", "col.score")


def to_published_entries(recommendations: str | Column) -> Column:
    """Convert a recommendations array to the published (asin, score) entry format."""
    return F.transform(
        recommendations, lambda item: make_entry(item["parent_asin"], item["score"])
    )
