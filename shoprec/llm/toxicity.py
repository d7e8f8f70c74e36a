"""Toxicity scoring for deobfuscated text.

The classifier is a noisy-OR model over features (`cues`), which are whole words and their prefixes.
Each feature present in a text adds its weight, and the score is 1 - exp(-sum), so a feature's
contribution does not depend on text length. Features and weights are learned from labels; there is
no built-in word list.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoprec.functions.matrices import to_list_array
from shoprec.llm import batches
from shoprec.llm.deobfuscation import Deobfuscator, fit_deobfuscator
from shoprec.llm.expressions import sanitize_text
from shoprec.scaling.scratch import materialize
from shoprec.scaling.skew import skew_aware_join

MAX_TRAIN_ROWS = 50_000
STEM_LENGTHS = range(3, 9)
# Minimum log-likelihood ratio in favour of the toxic class for a feature to be selected.
MIN_LOG_LIKELIHOOD_RATIO = 6.0
# L1 penalty on the weights, expressed as a pseudo-count of clean texts containing each feature.
PENALTY = 2.0
N_SWEEPS = 12
SLICE_BYTES = 2**21


@dataclass(frozen=True)
class ToxicityModel:
    """Features (`cues`) and their `weights`, plus a `base_weight` added for every text.

    Whole-word features end in a space.
    """

    restorer: Deobfuscator
    cues: pa.Array
    weights: np.ndarray
    base_weight: float = 0.0

    def cues_in(self, texts: pa.Array) -> pa.ListArray:
        """Return the indices into `cues` of the features present in each deobfuscated text."""
        text_idx, word_idx, word_features = _extract_word_features(self.restorer, texts)
        pairs = []
        for features in word_features:
            feature_idx = (
                pc.index_in(features, self.cues).fill_null(-1).to_numpy()[word_idx]
            )
            pairs.append(
                text_idx[feature_idx >= 0] << 32 | feature_idx[feature_idx >= 0]
            )
        pairs, _ = batches.value_counts(np.concatenate(pairs))
        return to_list_array(
            pairs.astype(np.int32), np.bincount(pairs >> 32, minlength=len(texts))
        )

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        text_idx, feature_idx = _flatten_with_indices(self.cues_in(texts))
        weight_sums = np.bincount(text_idx, self.weights[feature_idx], len(texts))
        return pa.array(-np.expm1(-self.base_weight - weight_sums))


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_train_rows: int = MAX_TRAIN_ROWS,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit the deobfuscator on all `documents` and the classifier on those labelled 0 or 1.

    At most `max_train_rows` labelled ids are sampled by hash. This bounds the broadcast size, so
    the texts are never shuffled. A feature is selected if it reaches `MIN_LOG_LIKELIHOOD_RATIO`
    over either distinct texts or all rows. Exact duplicates can therefore get their own features
    selected, but cannot exclude those of other texts.

    Null ids and labels are ignored. An id with both labels is treated as toxic, and duplicate
    documents each count in the fit. If there are no toxic examples, every text scores 0.
    """
    deobfuscator = fit_deobfuscator(documents, text_column)
    valid_labels = (
        labels.select(id_column, F.col(label_column).cast("int") == 1)
        .toDF("id", "is_toxic")
        .dropna()
    )
    valid_labels = valid_labels.groupBy("id").agg(F.max("is_toxic").alias("is_toxic"))
    sampled_labels = materialize(
        valid_labels.orderBy(F.xxhash64("id"), "id").limit(max_train_rows), "labels"
    )
    texts = documents.select(id_column, sanitize_text(text_column)).toDF("id", "text")
    examples = texts.join(F.broadcast(sampled_labels), "id").select("is_toxic", "text")
    examples = _deduplicate_examples(examples)
    class_counts = (
        examples.groupBy("is_toxic").agg(F.count("*"), F.sum("copies")).collect()
    )
    class_counts = {is_toxic: counts for is_toxic, *counts in class_counts}
    toxic_texts, toxic_rows = class_counts.get(True, (0, 0))
    clean_texts, clean_rows = class_counts.get(False, (0, 0))
    if not toxic_rows:
        return ToxicityModel(deobfuscator, pa.array([], pa.string()), np.zeros(0))

    text_llr = _log_likelihood_ratio(
        "toxic_texts", "clean_texts", toxic_texts / (toxic_texts + clean_texts)
    )
    row_llr = _log_likelihood_ratio(
        "toxic_rows", "clean_rows", toxic_rows / (toxic_rows + clean_rows)
    )
    # Among features that match the same texts, the first gets the weight. Prefer the longest
    # prefix, which is the least likely to cause false positives.
    tie_breakers = F.col("cue").endswith(" "), F.length("cue").desc(), "cue"
    selected_features = (
        _count_features(examples, deobfuscator)
        .filter(F.greatest(text_llr, row_llr) >= MIN_LOG_LIKELIHOOD_RATIO)
        .orderBy(text_llr.desc(), row_llr.desc(), *tie_breakers)
        .select("cue", "clean_rows")
        .toArrow()
    )
    model = ToxicityModel(
        deobfuscator,
        selected_features["cue"].combine_chunks(),
        np.zeros(len(selected_features)),
    )
    feature_indices = batches.map_text_batches(model.cues_in, "text", "array<int>")
    toxic_features, sample_weights = (
        examples.filter("is_toxic").select(feature_indices, "copies").toArrow().columns
    )
    weights, base_weight = _fit_noisy_or(
        toxic_features.combine_chunks(),
        sample_weights.to_numpy(),
        selected_features["clean_rows"].to_numpy(),
        clean_rows,
    )
    nonzero_features = model.cues.filter(weights > 0)
    return replace(
        model,
        cues=nonzero_features,
        weights=weights[weights > 0],
        base_weight=base_weight,
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a `score` column from 0 to 1 that depends only on the row's full deobfuscated text.

    Null and empty texts score the same as any text with no features. Duplicates get equal scores.
    """
    score = batches.map_text_batches(model.scores, text_column, "double", SLICE_BYTES)
    return documents.withColumn("score", score)


def _extract_word_features(
    deobfuscator: Deobfuscator, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, list]:
    """Deobfuscate and tokenize texts, then extract each word's features.

    Return the text and word indices of the distinct (text, word) pairs, and one array per feature
    type (each prefix length, then the whole word), indexed by word.
    """
    code_points, offsets = deobfuscator.restored_points(texts)
    letters = batches.map_characters(code_points, batches.letter_or_space, np.uint32)
    words, n_words = batches.split_words(batches.from_code_points(letters, offsets))
    encoded = words.dictionary_encode()
    pairs, _ = batches.value_counts(
        batches.segment_ids(n_words) << 32 | encoded.indices.to_numpy()
    )
    whole_words = pc.binary_join_element_wise(encoded.dictionary, "", " ")
    prefixes = [
        pc.utf8_slice_codeunits(whole_words, 0, n_chars) for n_chars in STEM_LENGTHS
    ]
    return pairs >> 32, pairs.astype(np.int32), [*prefixes, whole_words]


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Deduplicate (is_toxic, text) rows by text digest, with the row count in `copies`."""
    with_row_ids = materialize(
        examples.withColumn("row", F.monotonically_increasing_id()), "examples"
    )
    groups = with_row_ids.groupBy("is_toxic", F.unhex(F.sha2("text", 256)))
    first_rows = groups.agg(F.min("row").alias("row"), F.count("*").alias("copies"))
    first_rows = materialize(first_rows.select("row", "copies"), "copies")
    return skew_aware_join(with_row_ids, first_rows, "row", "inner").select(
        "is_toxic", "text", "copies"
    )


def _count_features(examples: DataFrame, deobfuscator: Deobfuscator) -> DataFrame:
    """Count the distinct texts and total rows containing each feature (`cue`), per class."""
    count_columns = "clean_texts", "toxic_texts", "clean_rows", "toxic_rows"

    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for row_slice in batches.slice_texts(batch["text"], SLICE_BYTES):
                is_toxic, texts, row_counts = batch[row_slice].columns
                text_idx, word_idx, word_features = _extract_word_features(
                    deobfuscator, texts
                )
                encoded = pa.concat_arrays(word_features).dictionary_encode()
                feature_idx = encoded.indices.to_numpy().reshape(
                    len(word_features), -1
                )[:, word_idx]
                pairs, _ = batches.value_counts((text_idx << 32 | feature_idx).ravel())
                bin_idx = (
                    2 * pairs.astype(np.int32) + is_toxic.to_numpy(False)[pairs >> 32]
                )
                columns = [encoded.dictionary]
                for sample_weights in (None, row_counts.to_numpy()[pairs >> 32]):
                    sums = np.bincount(
                        bin_idx, sample_weights, 2 * len(encoded.dictionary)
                    )
                    columns.extend(sums.astype(np.int64).reshape(-1, 2).T)
                yield pa.record_batch(columns, ["cue", *count_columns])

    partial_counts = examples.mapInArrow(
        count_partition,
        ", ".join(["cue string", *(f"{name} bigint" for name in count_columns)]),
    )
    return partial_counts.groupBy("cue").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )


def _log_likelihood_ratio(
    toxic_column: str, clean_column: str, base_rate: float
) -> Column:
    """Return the log-likelihood ratio of a feature's toxic rate against `base_rate`.

    The result is null unless the feature's rate is higher.
    """
    n_toxic = F.col(toxic_column)
    n_clean = F.col(clean_column)
    toxic_rate = n_toxic / (n_toxic + n_clean)
    clean_term = F.when(
        n_clean > 0, n_clean * F.log((1 - toxic_rate) / (1 - base_rate))
    ).otherwise(0)
    return F.when(
        toxic_rate > base_rate, n_toxic * F.log(toxic_rate / base_rate) + clean_term
    )


def _flatten_with_indices(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return pc.list_parent_indices(lists).to_numpy(), lists.flatten().to_numpy()


def _fit_noisy_or(
    toxic_features: pa.ListArray,
    sample_weights: np.ndarray,
    clean_counts: np.ndarray,
    n_clean: int,
) -> tuple[np.ndarray, float]:
    """Fit the feature weights and base weight by coordinate ascent on the concave log-likelihood.

    Clean texts affect the likelihood only through the number that contain each feature.
    """
    text_idx, feature_idx = _flatten_with_indices(toxic_features)
    offsets = batches.offsets(np.bincount(feature_idx, minlength=len(clean_counts)))
    texts_by_feature = [
        *np.split(text_idx[np.argsort(feature_idx)], offsets[1:])[:-1],
        np.arange(len(toxic_features)),
    ]
    costs = np.append(clean_counts, n_clean) + PENALTY
    weights = np.zeros(len(costs))
    weight_sums = np.zeros(len(toxic_features))
    for _ in range(N_SWEEPS):
        for index, matching_texts in enumerate(texts_by_feature):
            other_weight_sums = np.maximum(
                weight_sums[matching_texts] - weights[index], 1e-9
            )
            weights[index] = _bisect_weight(
                other_weight_sums, sample_weights[matching_texts], costs[index]
            )
            weight_sums[matching_texts] = other_weight_sums + weights[index]
    return weights[:-1], float(weights[-1])


def _bisect_weight(
    other_weight_sums: np.ndarray, sample_weights: np.ndarray, cost: float
) -> float:
    """Bisect for the non-negative weight where the marginal gain on toxic texts drops to `cost`."""

    def has_positive_gradient(weight: float) -> bool:
        return (
            np.sum(
                sample_weights / np.expm1(np.minimum(other_weight_sums + weight, 50))
            )
            > cost
        )

    low = 0.0
    high = np.log1p(sample_weights.sum() / cost) if has_positive_gradient(0.0) else 0.0
    while high - low > 1e-6:
        middle = (low + high) / 2
        low, high = (middle, high) if has_positive_gradient(middle) else (low, middle)
    return low
