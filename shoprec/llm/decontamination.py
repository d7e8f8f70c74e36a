"""Detect and remove documents that contain benchmark text, verbatim or with small edits.

Benchmark items are split into passages that together cover every sliding window of the item, so a
partial match is found at any offset. The deduplicated passages are sent to the executors in blocks
of bounded size. Each block takes one scan of the corpus using `qgram_search`, and q-grams are never
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shoprec.functions.matrices import to_list_array
from shoprec.llm import batches
from shoprec.llm.expressions import unique_column_name, sanitize_text
from shoprec.llm.qgram_search import TEXT_DELIMITER, PassageIndex, normalize_texts
from shoprec.scaling.scratch import materialize
from shoprec.scaling.skew import skew_aware_join

LEAKS_TYPE = "array<struct<start:int,end:int,item_id:bigint,edits:int>>"


@dataclass(frozen=True)
class LeakRule:
    """Matching criteria for benchmark leaks. Case, punctuation and spacing are always ignored.

    passage_chars: length of the item window that must match (about 13 words), at any offset.
        A shorter item is treated as a single window.
    chars_per_edit: one edit is allowed per this many characters of a window.
    min_chars: shorter items are skipped because they would match by chance.
    q: q-gram length used by the filter. Affects only speed.
    block_passages: maximum number of passages a task holds at once. Affects only memory and speed.
    """

    passage_chars: int = 80
    chars_per_edit: int = 10
    min_chars: int = 20
    q: int = 8
    block_passages: int = 25_000

    def __post_init__(self) -> None:
        if (
            not 1
            <= self.q
            <= min(self.chars_per_edit, self.min_chars, self.passage_chars)
        ):
            raise ValueError(
                "with q above chars_per_edit or a length, the filter loses matches"
            )

    def passages(self, item: str) -> list[str]:
        """Split a normalized item into overlapping passages, with each window in exactly one."""
        if len(item) < self.min_chars:
            return []
        last_start = max(0, len(item) - self.passage_chars)
        starts = [*range(0, last_start, max(1, self.passage_chars // 2)), last_start]
        spans = pairwise([*starts, last_start + 1])
        return [item[start : stop - 1 + self.passage_chars] for start, stop in spans]


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    text_col: str = "text",
    output_col: str = "leaks",
) -> DataFrame:
    """Add `output_col`, a sorted array with the (start, end, item_id, edits) of each passage match.

    A passage matches if any of its windows does, and the best-matching window is reported.

    `benchmark` must have `item_id` and `text` columns. A passage shared by several items is
    reported under the smallest ID. If a passage occurs more than once in a text, the best match is
    reported, with ties going to the earliest. Texts are searched in full, regardless of length.
    Null or empty texts, null items and an empty benchmark produce no matches. Duplicate rows get
    identical results.
    """
    blocks = _iter_passage_blocks(benchmark, rule)
    leaks = _find_block_leaks(next(blocks, []), rule, text_col)
    key_col = unique_column_name(documents, "text_key")
    extra_col = unique_column_name(documents, "more_leaks")
    keyed = documents.withColumn(key_col, F.unhex(F.sha2(sanitize_text(text_col), 256)))

    def scan_block(block: list[Row]) -> DataFrame:
        matches = keyed.select(
            key_col,
            F.explode(_find_block_leaks(block, rule, text_col)).alias(extra_col),
        )
        return materialize(matches.distinct(), "leaks")

    # The first block is searched inline. Later blocks' matches are materialized and joined back.
    if extra_matches := [scan_block(block) for block in blocks]:
        leaks_by_text = (
            reduce(DataFrame.union, extra_matches)
            .groupBy(key_col)
            .agg(F.collect_set(extra_col).alias(extra_col))
        )
        documents = skew_aware_join(
            keyed, materialize(leaks_by_text, "leaks"), key_col, "left"
        )
        leaks = F.concat(leaks, F.coalesce(extra_col, F.array()))
    return documents.withColumn(output_col, F.sort_array(F.array_distinct(leaks))).drop(
        key_col, extra_col
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows in which `find_leaks` finds a match, leaving the others unchanged."""
    leaks_col = unique_column_name(documents, "leaks")
    return (
        find_leaks(documents, benchmark, rule, text_col, leaks_col)
        .filter(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )


def _iter_passage_blocks(benchmark: DataFrame, rule: LeakRule) -> Iterator[list[Row]]:
    def split_passages(items: pa.Array) -> pa.Array:
        code_points, source_positions, bounds = normalize_texts(items)
        normalized = batches.from_code_points(
            code_points, np.searchsorted(source_positions, bounds)
        ).to_pylist()
        passages = [
            rule.passages(item.rstrip(" " + chr(TEXT_DELIMITER))) for item in normalized
        ]
        return pa.array(passages, pa.list_(pa.string()))

    passage = F.explode(
        batches.map_text_batches(split_passages, "text", "array<string>")
    ).alias("passage")
    distinct_passages = (
        benchmark.select("item_id", passage).groupBy("passage").agg(F.min("item_id"))
    )
    rows = materialize(distinct_passages, "passages").toLocalIterator()
    while block := list(islice(rows, rule.block_passages)):
        yield block


def _find_block_leaks(block: list[Row], rule: LeakRule, text_col: str) -> Column:
    if not block:
        return F.array().cast(LEAKS_TYPE)
    passages, item_ids = zip(*block, strict=True)
    index = PassageIndex.of(
        pa.array(passages), rule.q, rule.chars_per_edit, rule.passage_chars
    )
    item_ids = pa.array(item_ids, pa.int64())

    def search(texts: pa.Array) -> pa.Array:
        text_idx, passage_idx, edits, start, end = (
            values.astype(np.int32) for values in index.search(texts)
        )
        fields = {
            "start": start,
            "end": end,
            "item_id": item_ids.take(passage_idx),
            "edits": edits,
        }
        leaks = pa.record_batch(fields).to_struct_array()
        return to_list_array(leaks, np.bincount(text_idx, minlength=len(texts)))

    return batches.map_text_batches(search, text_col, LEAKS_TYPE)
