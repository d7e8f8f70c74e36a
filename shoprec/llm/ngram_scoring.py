"""Score texts with an unpruned word n-gram model trained on the same corpus.

The model grows with the corpus, so it is never broadcast or held on a single machine:

1. Texts are packed into token blocks of bounded size and written to scratch storage.
2. For each n-gram order, a block sends its distinct n-grams and their training counts to a
   `CountExchange`, which responds with the corpus-wide totals.
3. Each block uses the responses to build the part of the backoff automaton it can reach, then
   scores its texts with it.

To avoid skew, each block sends an n-gram only once however frequent it is, and n-grams that share a
frequent prefix are spread across all shards of the exchange. Per-task load therefore does not grow
with the corpus. Words and n-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoprec.functions.matrices import to_list_array
from shoprec.llm import batches
from shoprec.llm.backoff_automaton import BackoffAutomaton, Smoothing, TokenBlock
from shoprec.llm.count_exchange import (
    FAN_IN,
    REQUEST_SCHEMA,
    CountExchange,
    answer_count_requests,
)
from shoprec.llm.expressions import sanitize_text
from shoprec.scaling.scratch import materialize, new_scratch_path
from shoprec.session import clone_session

ORDER = 3
BLOCK_BYTES = 2**22
SHARD_TOKENS = 2**20

COUNTING_SETTINGS = {
    # Remove each n-gram order's shuffle files from executor disks before shuffling the next order.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def score_texts(
    documents: DataFrame,
    is_training: Column,
    order: int = ORDER,
    smoothing: Smoothing = Smoothing(),
    id_column: str = "doc_id",
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
    shard_tokens: int = SHARD_TOKENS,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Train on the rows where `is_training` is true, then score the full text of every row.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended.
    Returns one row per input row with its id, `is_training`, `n_tokens`, `n_known` (tokens seen in
    training), `train_tokens` (training set size), `score` (log10 probability of the text) and
    `base_score` (log10 probability under the unigram model).

    A null or empty text has only the end-of-text token. Duplicate rows are counted and returned
    each time, ids may be null, and other columns are ignored. Without training rows every score is
    0. `block_bytes`, `shard_tokens` and `fan_in` control task size and do not affect the result.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = documents.sparkSession
    id_type = documents.select(id_column).dtypes[0][1]
    input_df = documents.select(
        id_column, is_training.eqNullSafe(True), sanitize_text(text)
    )
    packed_df = input_df.toDF("id", "is_training", "text").mapInArrow(
        partial(_pack_token_blocks, block_bytes=block_bytes),
        f"""ids array<{id_type}>, is_training array<boolean>, lengths array<bigint>, words binary,
        tokens binary, n_tokens bigint, train_tokens bigint""",
    )
    packed_df = packed_df.withColumn("block", F.monotonically_increasing_id())
    path = new_scratch_path(spark, "tokens")
    packed_df.write.parquet(path, compression="zstd")

    blocks_df = (
        clone_session(spark, COUNTING_SETTINGS)
        .read.schema(packed_df.schema)
        .parquet(path)
    )
    n_blocks, n_tokens, train_tokens = _sum_columns(
        blocks_df, F.lit(1), "n_tokens", "train_tokens"
    )
    n_shards = math.ceil(n_tokens / shard_tokens)
    count_type = np.min_scalar_type(train_tokens)
    exchange = CountExchange(n_blocks, n_shards, count_type, fan_in)
    response_dfs = [
        materialize(
            _lookup_corpus_counts(blocks_df, n, exchange), "gram-counts", reader=spark
        )
        for n in range(1, order + 1)
    ]
    (vocab_size,) = _sum_columns(response_dfs[0], "n_distinct")
    unigram_normalizer = train_tokens + 0.5 * (vocab_size + 1)

    def score_group(row: pa.Table, responses: pa.Table) -> pa.Table:
        counts = [
            exchange.totals(responses.filter(pc.field("n") == n))
            for n in range(1, order + 1)
        ]
        return _score_block(row, counts, unigram_normalizer, smoothing)

    scores_df = (
        spark.read.schema(packed_df.schema)
        .parquet(path)
        .groupBy("block")
        .cogroup(reduce(DataFrame.union, response_dfs).groupBy("sender"))
        .applyInArrow(
            score_group,
            f"""id {id_type}, is_training boolean, n_tokens bigint, n_known bigint,
            base_score double, score double""",
        )
    )
    scores_df = scores_df.withColumn("train_tokens", F.lit(train_tokens).cast("bigint"))
    return scores_df.withColumnRenamed("id", id_column)


def _sum_columns(rows: DataFrame, *columns: str | Column) -> list[int]:
    return [total or 0 for total in rows.agg(*map(F.sum, columns)).first()]


def _pack_token_blocks(
    rows: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches.rebatch_by_text_size(rows, block_bytes):
        ids, is_training, texts = batch.columns
        block = TokenBlock.of(texts)
        # Split into byte planes: the high bytes are mostly zero and compress best when contiguous.
        byte_planes = block.tokens.view(np.uint8).reshape(-1, 4).T
        yield pa.record_batch(
            {
                "ids": to_list_array(ids, [len(ids)]),
                "is_training": to_list_array(is_training, [len(ids)]),
                "lengths": [block.lengths],
                "words": [block.words.tobytes()],
                "tokens": [byte_planes.tobytes()],
                "n_tokens": [block.lengths.sum()],
                "train_tokens": [block.lengths[is_training.to_numpy(False)].sum()],
            }
        )


def _unpack_token_block(row: pa.Table | pa.RecordBatch) -> TokenBlock:
    words = np.frombuffer(row["words"][0].as_py(), np.uint64)
    byte_planes = np.frombuffer(row["tokens"][0].as_py(), np.uint8).reshape(4, -1)
    tokens = byte_planes.T.ravel().view(np.int32)
    return TokenBlock(words, tokens, row["lengths"][0].values.to_numpy())


def _lookup_corpus_counts(
    blocks_df: DataFrame, n: int, exchange: CountExchange
) -> DataFrame:
    """Return the corpus-wide training counts of each block's n-grams of order `n`."""

    def build_requests(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in rows for i in range(len(batch))):
            block = _unpack_token_block(row)
            is_training = row["is_training"][0].values.to_numpy(False)
            ends, hashes = block.grams(n)
            is_counted = np.append(False, np.repeat(is_training, block.lengths))[ends]
            keys, _ = batches.value_counts(hashes)
            counts = np.diff(
                np.searchsorted(np.sort(hashes[is_counted]), keys, "right"), prepend=0
            )
            yield exchange.requests(keys, counts, row["block"][0].as_py())

    input_df = blocks_df.select("block", "is_training", "lengths", "words", "tokens")
    return answer_count_requests(
        input_df.mapInArrow(build_requests, REQUEST_SCHEMA), exchange
    ).withColumn("n", F.lit(n))


def _score_block(
    row: pa.Table,
    counts: list[np.ndarray],
    unigram_normalizer: float,
    smoothing: Smoothing,
) -> pa.Table:
    block = _unpack_token_block(row)
    log_probs = BackoffAutomaton.for_block(
        block, counts, unigram_normalizer, smoothing
    ).traverse(block.tokens)
    unigram_counts = counts[0][np.unique(block.words, return_inverse=True)[1]].astype(
        float
    )
    unigram_log_probs = np.log10((unigram_counts + 0.5) / unigram_normalizer)
    return pa.table(
        {
            "id": row["ids"][0].values,
            "is_training": row["is_training"][0].values,
            "n_tokens": block.lengths,
            "n_known": block.sum_by_text((unigram_counts > 0)[block.tokens]),
            "base_score": block.sum_by_text(unigram_log_probs[block.tokens]),
            "score": block.sum_by_text(log_probs),
        }
    )
