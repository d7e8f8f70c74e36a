"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random +1/-1 vector. An n-gram vector is the element-wise product of its
letter vectors, each rotated by its position. A text profile is the sum of its n-gram vectors, and a
language prototype is the sum of its text profiles. The predicted language is the prototype with the
highest cosine similarity.

A short text covers few of its language's n-grams, so its similarity is low even for the correct
language. Out-of-distribution texts are therefore detected by comparing against an expected score.

Texts are never shuffled: during training, each task emits one partial sum per language.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoprec.llm import batches
from shoprec.llm.expressions import sanitize_text, with_struct_fields

UNDETERMINED = "und"
# Prototypes are shipped to every task, so high-cardinality label columns are rejected.
MAX_LANGUAGES = 2000
MIN_FIT = 0.5
TRIGRAM_BATCH_SIZE = 4096
SPACE = ord(" ")
LETTER_BITS = 21


@dataclass(frozen=True)
class Profile:
    """The sum of `n_trigrams` trigram vectors."""

    vector: np.ndarray
    n_trigrams: int

    @property
    def variety(self) -> float:
        """Effective number of distinct trigrams, estimated from the count and the vector norm."""
        return float(self.n_trigrams) ** 2 / max(
            1.0, np.mean(self.vector.astype(float) ** 2)
        )


@dataclass(frozen=True)
class Profiler:
    """Encodes texts as letter-trigram vectors of size `dimensions`, a multiple of 64."""

    dimensions: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions < 64 or self.dimensions % 64:
            raise ValueError("dimensions must be a positive multiple of 64")

    def profiles(self, texts: pa.Array) -> Iterator[Profile | None]:
        """Yield the profile of each text, or None if it contains no letters.

        Trigrams are weighted by the square root of their count so that repeated lines do not
        dominate. Case is ignored, and each run of non-letters collapses to a single space.
        """
        letters, offsets = batches.to_code_points(texts, " ", " ")
        letters = batches.map_characters(letters, batches.letter_or_space, np.uint32)
        is_present = np.zeros(letters.max() + 1, bool)
        is_present[letters] = True
        letter_to_row = np.cumsum(is_present, dtype=np.int32) - 1
        first, second, third = self._rotated_vectors(np.flatnonzero(is_present))
        mask = 2**LETTER_BITS - 1
        for text in np.split(letters, offsets[1:-1]):
            trigrams, counts = _count_trigrams(text, letter_to_row)
            trigrams = np.repeat(trigrams, np.rint(np.sqrt(counts)).astype(int))
            n_negative = 0
            for start in range(0, len(trigrams), TRIGRAM_BATCH_SIZE):
                batch = trigrams[start : start + TRIGRAM_BATCH_SIZE]
                vectors = first.take(batch >> 2 * LETTER_BITS, axis=0)
                vectors ^= second.take(batch >> LETTER_BITS & mask, axis=0)
                vectors ^= third.take(batch & mask, axis=0)
                n_negative += batches.bit_counts(vectors)
            yield (
                Profile(len(trigrams) - 2 * n_negative, len(trigrams))
                if len(trigrams)
                else None
            )

    def _rotated_vectors(self, letters: np.ndarray) -> list[np.ndarray]:
        """Return bit-packed letter vectors for each trigram position.

        A set bit represents -1, so XOR implements element-wise multiplication.
        """
        n_bytes = self.dimensions // 8
        seeds = (f"{self.seed}:{letter}".encode() for letter in letters.tolist())
        random_bytes = b"".join(
            hashlib.shake_128(seed).digest(n_bytes) for seed in seeds
        )
        vectors = np.frombuffer(random_bytes, np.uint8).reshape(-1, n_bytes)
        return [np.roll(vectors, shift, axis=1) for shift in (2, 1, 0)]


@dataclass(frozen=True)
class LanguageModel:
    """Languages sorted by name, each with a unit-norm prototype and its `Profile.variety`."""

    profiler: Profiler
    languages: list[str]
    prototypes: np.ndarray
    varieties: list[float]

    @property
    def chance_score(self) -> float:
        """Noise floor: three standard deviations of the cosine between unrelated profiles."""
        return 3 / self.profiler.dimensions**0.5

    def predict(self, text: str | Column) -> Column:
        """Return a struct column of `lang_pred`, `score` and `expected_score`.

        See `identify_languages` for the first two. `expected_score` is the cosine similarity
        expected of a text in the predicted language with the same trigram diversity.
        """

        def classify_profile(profile: Profile | None) -> tuple[str, float, float]:
            if profile is None or not self.languages:
                return UNDETERMINED, 0.0, 0.0
            cosines = self.prototypes @ _l2_normalize(profile.vector)
            best = cosines.argmax()
            expected_score = min(1.0, profile.variety / self.varieties[best]) ** 0.5
            return (
                self.languages[best],
                min(1.0, max(0.0, cosines[best])),
                expected_score,
            )

        def predict_batch(texts: pa.Array) -> pa.Array:
            score_fields = {"score": pa.float64(), "expected_score": pa.float64()}
            struct_type = pa.struct({"lang_pred": pa.string(), **score_fields})
            return pa.array(
                map(classify_profile, self.profiler.profiles(texts)), struct_type
            )

        output_schema = "lang_pred string, score double, expected_score double"
        return batches.map_text_batches(predict_batch, text, output_schema)


def fit_language_model(
    documents: DataFrame,
    profiler: Profiler = Profiler(),
    text: str = "text",
    label: str = "lang",
) -> LanguageModel:
    """Aggregate the labelled texts into one prototype per language.

    Rows with a null label or no letters are ignored. Duplicate rows are counted each time. The sums
    use integer arithmetic, so the model does not depend on partitioning.
    """
    labelled_df = documents.select(
        F.col(label).alias("label"), sanitize_text(text).alias("text")
    )
    labelled_df = labelled_df.dropna(subset="label")
    if labelled_df.select("label").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"{label} holds more than {MAX_LANGUAGES} languages")

    def sum_profiles(partition: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(int)
        for batch in partition:
            for chunk in batches.slice_texts(batch["text"]):
                langs, texts = batch[chunk].columns
                for lang, profile in zip(
                    langs.to_pylist(), profiler.profiles(texts), strict=True
                ):
                    if profile is not None:
                        sums[lang] += np.append(profile.vector, profile.n_trigrams)
        for lang, total in sums.items():
            yield pa.record_batch({"label": [lang], "total": [total]})

    aggregated = (
        labelled_df.mapInArrow(sum_profiles, "label string, total array<bigint>")
        .select("label", F.posexplode("total").alias("dimension", "value"))
        .groupBy("label", "dimension")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by([("label", "ascending"), ("dimension", "ascending")])
    )
    totals = aggregated["value"].to_numpy().reshape(-1, profiler.dimensions + 1)
    languages = aggregated["label"].unique()
    varieties = [Profile(t[:-1], t[-1]).variety for t in totals]
    return LanguageModel(
        profiler, languages.to_pylist(), _l2_normalize(totals[:, :-1]), varieties
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the predicted language `lang_pred` and its cosine similarity `score`, clipped to [0, 1].

    Ties are broken by language name. Texts that are null or contain no letters get `und` and 0, as
    do all texts if the model has no languages. Each row is classified independently on its full
    text, and duplicates are preserved.
    """
    return with_struct_fields(documents, model.predict(text), "lang_pred", "score")


def filter_known_languages(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float | None = None,
    text: str = "text",
    min_fit: float = MIN_FIT,
) -> DataFrame:
    """Return the rows whose text is in one of the model's languages, unmodified.

    Drops texts that contain no letters or score below `min_score` (default: `model.chance_score`).
    Also drops texts that score below `min_fit * expected_score - model.chance_score`, which catches
    gibberish and unknown languages in a known script. If the model has no languages, every text
    that contains a letter is kept.
    """
    if not model.languages:
        return documents.filter(F.col(text).rlike(r"\p{L}"))
    prediction = model.predict(text)
    score_threshold = model.chance_score if min_score is None else min_score
    fit_threshold = min_fit * prediction["expected_score"] - model.chance_score
    score = prediction["score"]
    return documents.filter(
        (score > 0) & (score >= F.greatest(F.lit(score_threshold), fit_threshold))
    )


def _count_trigrams(
    letters: np.ndarray, letter_to_row: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct trigrams, each packed as three letter-vector indices, and their counts."""
    is_letter = letters != SPACE
    row_indices = letter_to_row[
        letters[np.append(True, is_letter[1:] | is_letter[:-1])]
    ]
    trigrams = np.zeros(max(0, len(row_indices) - 2), np.int64)
    for position in range(3):
        trigrams <<= LETTER_BITS
        trigrams |= row_indices[position : position + len(trigrams)]
    return batches.value_counts(trigrams)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(float)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1)
