"""Tests of the sharded n-gram automaton against a count-based reference model with smoothing."""

import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoprec.llm import queries
from shoprec.llm.ngram_scoring import score_texts
from shoprec.session import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    generate_text,
    read_input_rows,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    settings,
    collect_sorted_tuples,
)

SCORE_COLUMNS = "doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.order, self.counts = order, Counter()
        for ngram in (ngram for text in texts for ngram in self.grams(text)):
            self.counts.update(ngram[start:] for start in range(len(ngram)))
        self.words = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.n_tokens = sum(self.counts[word,] for word in self.words)

    def grams(self, text):
        tokens = (b"", *(text or "").encode().lower().split(), b"")
        return [
            tokens[max(0, end - self.order) : end] for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.5) / (
                self.n_tokens + 0.5 * (len(self.words) + 1)
            )
        context_count = self.counts[ngram[:-1]]
        backoff_prob = self.probability(ngram[1:])
        prior_weight = 4 * context_count**0.75
        return (
            (self.counts[ngram] + prior_weight * backoff_prob)
            / (context_count + prior_weight)
            if context_count
            else backoff_prob
        )

    def figures(self, text):
        ngrams = self.grams(text)
        return (
            len(ngrams),
            sum(self.counts[ngram[-1:]] > 0 for ngram in ngrams),
            self.n_tokens,
            math.fsum(math.log10(self.probability(ngram[-1:])) for ngram in ngrams),
            math.fsum(math.log10(self.probability(ngram)) for ngram in ngrams),
        )


def test_reference_probabilities_sum_to_one_for_each_context():
    model = ReferenceNgramModel(
        [generate_text(seed, 30, "a b") for seed in range(9)], 3
    )
    for context in [(), (b"",), (b"a",), (b"", b"a"), (b"a", b"b"), (b"new", b"b")]:
        total = sum(
            model.probability((*context, word)) for word in [*model.words, b"new"]
        )
        assert total == pytest.approx(1)


@pytest.mark.parametrize(
    "order, block_bytes, shard_tokens",
    [(1, 2**22, 2**21), (2, 900, 9000), (4, 900, 30_000)],
)
def test_scores_match_reference_across_block_and_shard_sizes(
    spark, order, block_bytes, shard_tokens
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed % 25, 12 * seed, "a B c") for seed in range(40)),
    ]
    model = ReferenceNgramModel([text for i, text in enumerate(texts) if i % 4], order)
    docs_df = with_conflicting_columns(documents(spark, texts))
    is_training = F.col("doc_id") % 4 > 0
    size_options = {"block_bytes": block_bytes, "shard_tokens": shard_tokens}
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        scores_df = score_texts(docs_df, is_training, order, **size_options)
    expected = [(i, *model.figures(text)) for i, text in enumerate(texts)]
    assert_same_rows(collect_sorted_tuples(scores_df.select(*SCORE_COLUMNS)), expected)
    assert "Broadcast" not in get_physical_plan(scores_df)


def test_scores_match_reference_with_multi_level_aggregation(spark):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *(generate_text(seed % 25, 12 * seed, "a B c") for seed in range(30)),
    ]
    model = ReferenceNgramModel([text for i, text in enumerate(texts) if i % 4], 3)
    size_options = {"block_bytes": 900, "shard_tokens": 300, "fan_in": 3}
    scores_df = score_texts(
        documents(spark, texts), F.col("doc_id") % 4 > 0, **size_options
    )
    expected = [(i, *model.figures(text)) for i, text in enumerate(texts)]
    assert_same_rows(collect_sorted_tuples(scores_df.select(*SCORE_COLUMNS)), expected)


def test_scores_all_documents_without_training_on_held_out_split(spark, small_shop):
    texts = {
        row["doc_id"]: row["text"] for row in read_input_rows(small_shop, "documents")
    }
    held_out = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in texts}
    model = ReferenceNgramModel(
        [text for i, text in texts.items() if not held_out[i]], 3
    )
    scores_df = queries.language_model_scores(spark, small_shop).select(
        "held_out", *SCORE_COLUMNS
    )
    expected = [(held_out[i], i, *model.figures(text)) for i, text in texts.items()]
    assert_same_rows(collect_sorted_tuples(scores_df), expected)


def test_word_order_affects_score_but_not_base_score(spark):
    docs_df = documents(
        spark, ["the cat sat down", "down sat cat the", *["the cat sat down"] * 5]
    )
    scores_df = score_texts(docs_df, F.col("doc_id") > 1)
    (original_score, reversed_score, *_), base_scores = collect_by_doc_id(
        scores_df, "score"
    ), collect_by_doc_id(scores_df, "base_score")
    assert original_score > base_scores[0] == pytest.approx(base_scores[1])
    assert base_scores[1] > reversed_score


def test_scores_null_and_duplicate_ids_without_training_rows(spark):
    docs_df = create_local_df(
        spark, [(None, "a b"), *[("x", None)] * 2], "doc_id string, text string"
    )
    scores_df = score_texts(docs_df, F.lit(None).cast("boolean")).select(*SCORE_COLUMNS)
    assert_same_rows(
        collect_sorted_tuples(scores_df),
        [(None, 3, 0, 0, 0.0, 0.0), *[("x", 1, 0, 0, 0.0, 0.0)] * 2],
    )
