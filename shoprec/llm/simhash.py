"""Near-duplicate document detection with SimHash (Charikar, 2002).

Each text is read once and reduced to a 64-bit fingerprint. Fingerprints are deduplicated before
comparison, so any number of exact copies adds only one row to the similarity search.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoprec.llm import batches
from shoprec.llm.anchors import find_near_duplicate_edges
from shoprec.llm.components import connected_components
from shoprec.llm.expressions import unique_column_name
from shoprec.scaling.scratch import materialize
from shoprec.scaling.skew import skew_aware_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42


def fingerprint(text: str | Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of the full text as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 hash of more than half of the text's shingles, counting
    duplicates. A text shorter than a shingle is treated as one shingle. Null texts and texts with
    no words hash to 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return batches.map_text_batches(
        partial(_compute_fingerprints, shingle_words=shingle_words), text, "bigint"
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the id, `fingerprint`, `component_id` and `component_size` of each input row.

    Fingerprints share an edge if their Hamming distance is at most `max_distance`. Each connected
    component is identified by its smallest non-null id. Texts with no words are grouped like any
    others. Duplicate rows and ids are counted separately. Other columns are ignored.
    """
    fingerprint_col = fingerprint(text, shingle_words).alias("fingerprint")
    fingerprints = materialize(
        documents.select(F.col(id_column).alias("id"), fingerprint_col), "fingerprints"
    )
    fingerprint_aggs = F.min("id").alias("first_id"), F.count("*").alias("n_rows")
    vertices = materialize(
        fingerprints.groupBy("fingerprint").agg(*fingerprint_aggs),
        "distinct-fingerprints",
    )
    roots = connected_components(
        find_near_duplicate_edges(vertices, max_distance)
    ).toDF("fingerprint", "root")

    members = vertices.join(roots, "fingerprint", "left")
    members = materialize(
        members.withColumn("root", F.coalesce("root", "fingerprint")), "members"
    )
    component_aggs = F.min("first_id").alias("component_id"), F.sum("n_rows").alias(
        "component_size"
    )
    groups = materialize(
        members.groupBy("root").agg(*component_aggs).filter("component_size > 1"),
        "groups",
    )
    assignments = skew_aware_join(
        members.select("fingerprint", "root"), groups, "root"
    ).drop("root")
    return skew_aware_join(fingerprints, assignments, "fingerprint", "left").select(
        F.col("id").alias(id_column),
        "fingerprint",
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one unmodified row, with the smallest id, from each of `near_duplicate_groups`.

    Null ids sort last, and ties on id are broken by a hash of the text.
    """
    key_column = unique_column_name(documents, "row_key")
    row_key = F.struct(
        F.isnull(id_column).alias("lacks_id"),
        F.col(id_column).alias("id"),
        F.xxhash64(text).alias("text_hash"),
    )
    keyed = documents.withColumn(key_column, row_key)
    groups = near_duplicate_groups(keyed, shingle_words, max_distance, key_column, text)
    is_first = (F.col(key_column) == F.col("component_id")).alias("is_first")
    key_counts = (
        groups.filter("component_size > 1").groupBy(key_column, is_first).count()
    )
    duplicate_keys = materialize(
        key_counts.filter("NOT is_first OR count > 1"), "surplus"
    )
    # A shuffle hash join shuffles the texts once and avoids sorting them.
    deduplicated = keyed.join(
        duplicate_keys.hint("shuffle_hash"), key_column, "left_anti"
    )
    if not (tied_keys := duplicate_keys.filter("is_first")).isEmpty():
        deduplicated = deduplicated.union(
            skew_aware_join(keyed, tied_keys, key_column, "left_semi").dropDuplicates(
                [key_column]
            )
        )
    return deduplicated.drop(key_column)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, n_words = batches.split_words(texts)
    word_bytes, word_offsets = batches.from_binaries(
        pc.binary_join_element_wise(words, "", " "), np.uint8
    )
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    start_word = batches.ranges(batches.offsets(n_words)[:-1], n_shingles)
    end_word = start_word + np.repeat(np.minimum(n_words, shingle_words), n_shingles)

    data = word_bytes.tobytes()
    digest = xxhash.xxh64_intdigest
    seed = HASH_SEED
    spans = zip(
        memoryview(word_offsets[start_word]),
        memoryview(word_offsets[end_word] - 1),
        strict=True,
    )
    hashes = np.fromiter(
        (digest(data[start:end], seed) for start, end in spans), "<u8", len(start_word)
    )
    hashes_by_text = np.split(
        hashes.view(np.uint8).reshape(-1, 8), np.cumsum(n_shingles)[:-1]
    )
    majority_bits = (
        2 * np.stack([batches.bit_counts(rows) for rows in hashes_by_text])
        > n_shingles[:, None]
    )
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))
