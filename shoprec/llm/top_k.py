"""Exact top-k maximum inner product search over vectors sorted by norm.

Candidates are shuffled once, range-partitioned by norm, then scanned for each bounded-size block of
queries. The candidates with the largest norms give each query an initial lower bound on its k-th
best score, which lets the scan skip candidates whose norm is too small. Tasks prune further per
bucket and return at most k rows per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoprec.llm.norm_buckets import INT64, MAX_BUCKET_ROWS, TopKSearch, Vectors
from shoprec.scaling.ordering import with_global_row_number, select_top_k_per_group
from shoprec.scaling.scratch import materialize, new_scratch_path

BLOCK_VALUES = 2**22
QUERY_BATCH_SIZE = 1024
RESULT_SCHEMA = "query_id bigint, id bigint, score bigint"


def quantize(vector: str | Column, scale: int = 1024) -> Column:
    """Map each component to floor(`scale` * x). Return null if any is null or non-finite."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    id_column: str = "vec_id",
    vector: str = "embedding",
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return up to `k` top candidates per query, as `query_id`, `rank`, the id column and `score`.

    Both DataFrames must have integer ids and integer vectors (see `quantize`); other columns are
    ignored. Scores are exact but saturate at the int64 limits. Ties go to the smaller id.

    Rows with a null id, vector or component are dropped. Vectors with fewer dimensions are
    zero-padded. Duplicate candidates are ranked separately; queries are deduplicated by id, keeping
    the lexicographically smallest vector. `block_values` limits how many vector components are
    broadcast at once and does not affect the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = candidates.sparkSession
    norm_order = [F.desc("norm"), F.col("id")]
    candidate_df = _with_norms(
        _filter_valid_vectors(candidates, id_column, vector)
    ).repartitionByRange(*norm_order)
    candidate_df = materialize(
        candidate_df.sortWithinPartitions(*norm_order), "vectors-by-length"
    )
    query_df = (
        _filter_valid_vectors(queries, id_column, vector)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    query_df = with_global_row_number(_with_norms(query_df), [F.col("id")], "number")
    n_queries, n_dims = query_df.selectExpr(
        "count(*)", "greatest(max(size(vector)), 1)"
    ).first()
    block_rows = max(1, block_values // n_dims)
    seed_table = (
        candidate_df.orderBy(*norm_order)
        .limit(min(MAX_BUCKET_ROWS, block_rows))
        .toArrow()
    )

    seeds = Vectors.of(seed_table, n_dims)
    output_path = new_scratch_path(spark, "neighbours")
    for start in range(0, max(1, n_queries), block_rows):
        block = query_df.filter(
            F.col("number").between(start, start + block_rows - 1)
        ).toArrow()
        scored_df = _search_query_block(
            Vectors.of(block, n_dims), seeds, candidate_df, k, skip_own_id, block_rows
        )
        top_k_df = select_top_k_per_group(
            scored_df, ["query_id"], [F.desc("score"), F.col("id")], k, "rank"
        )
        top_k_df = top_k_df.select(
            "query_id", "rank", F.col("id").alias(id_column), "score"
        )
        top_k_df.write.parquet(output_path, "append")
    return spark.read.schema(top_k_df.schema).parquet(output_path)


def _filter_valid_vectors(df: DataFrame, id_column: str, vector: str) -> DataFrame:
    df = df.select(F.col(id_column).cast("bigint"), F.col(vector).cast("array<bigint>"))
    return df.toDF("id", "vector").dropna().filter(F.forall("vector", F.isnotnull))


def _with_norms(df: DataFrame) -> DataFrame:
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return df.withColumn("norm", F.sqrt(squared_norm))


def _search_query_block(
    block: Vectors,
    seeds: Vectors,
    candidate_df: DataFrame,
    k: int,
    skip_own_id: bool,
    chunk_rows: int,
) -> DataFrame:
    """Return each partition's top k for a query block, pruned by score lower bounds from `seeds`."""
    query_batches = [
        block[i : i + QUERY_BATCH_SIZE] for i in range(0, len(block), QUERY_BATCH_SIZE)
    ]
    n_dims = block.values.shape[1]

    def run_searches(
        chunks: Iterator[Vectors], lower_bounds: list[np.ndarray]
    ) -> list[TopKSearch]:
        searches = [
            TopKSearch(batch, k, skip_own_id, bound)
            for batch, bound in zip(query_batches, lower_bounds)
        ]
        for bucket in (bucket for chunk in chunks for bucket in chunk.buckets()):
            for search in searches:
                search.visit(bucket)
        return searches

    seed_searches = run_searches(
        iter([seeds]), [np.full(len(batch), INT64.min) for batch in query_batches]
    )
    lower_bounds = [search.floors for search in seed_searches]
    min_norm = min(
        (search.needed_lengths().min() for search in seed_searches), default=np.inf
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(i, chunk_rows)
            for batch in batches
            for i in range(0, len(batch), chunk_rows)
        )
        for search in run_searches(
            (Vectors.of(chunk, n_dims) for chunk in chunks), lower_bounds
        ):
            yield search.results()

    return candidate_df.filter(F.col("norm") >= float(min_norm)).mapInArrow(
        scan_partition, RESULT_SCHEMA
    )
