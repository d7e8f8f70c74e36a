"""Tests of the q-gram search for benchmark passages against a brute-force edit distance."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shoprec.llm import qgram_search, queries
from shoprec.llm.decontamination import LeakRule, drop_contaminated, find_leaks
from shoprec.llm.qgram_search import PassageIndex
from shoprec.llm.tables import SCHEMAS
from shoprec.session import create_local_df
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    generate_text,
    read_input_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_tuples

# A synthetic benchmark question.
QUESTION = (
    "Which river flows through the old town, and how many bridges cross it today?"
)


def substring_edit_distance(passage, text):
    """Return the minimum edit distance between `passage` and any substring of `text`."""
    text_chars = np.array([*text], "U1")
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in passage:
        next_costs = costs + 1
        next_costs[1:] = np.minimum(next_costs[1:], costs[:-1] + (text_chars != char))
        costs = np.minimum.accumulate(next_costs - offsets) + offsets
    return costs.min()


def add_typos(text, n_edits, rng, alphabet):
    """Apply `n_edits` random deletions, insertions or substitutions to `text`."""
    for _ in range(n_edits):
        position, (n_deleted, n_inserted) = rng.randrange(len(text)), rng.choice(
            [(1, 0), (0, 1), (1, 1)]
        )
        text = (
            text[:position]
            + rng.choice(alphabet) * n_inserted
            + text[position + n_deleted :]
        )
    return text


def benchmark(spark, *items):
    return create_local_df(spark, items, SCHEMAS["benchmark"])


@pytest.mark.parametrize(
    "alphabet, q, per_edit", [("ab", 5, 5), ("abcd", 8, 10), ("äbcde", 3, 4)]
)
@pytest.mark.parametrize("hits_at_once", [2000, 2**20])
def test_qgram_filter_has_no_false_negatives(
    alphabet, q, per_edit, hits_at_once, monkeypatch
):
    monkeypatch.setattr(qgram_search, "HITS_AT_ONCE", hits_at_once)
    monkeypatch.setattr(qgram_search, "CHARS_AT_ONCE", hits_at_once // 4)
    rng = random.Random(q)

    def random_string(min_length, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    passages = [random_string(20, 80) for _ in range(12)] + [alphabet[0] * 40]
    edited_passages = (
        add_typos(passage, rng.randint(0, 12), rng, alphabet)
        for passage in passages * 12
    )
    texts = [
        random_string(0, 1) * rng.randint(0, 60) + text + random_string(0, 2)
        for text in edited_passages
    ]
    index = PassageIndex.of(pa.array(passages), q, per_edit)
    text_indices, passage_indices, edits, *_ = index.search(pa.array(texts))
    expected = [
        (i, j, distance)
        for i, text in enumerate(texts)
        for j, passage in enumerate(passages)
        if (distance := substring_edit_distance(passage, text))
        <= len(passage) // per_edit
    ]
    assert len(expected) > 50
    assert list(zip(text_indices, passage_indices, edits)) == expected


def test_finds_leaks_regardless_of_formatting_typos_and_position(spark):
    reformatted = QUESTION.upper().replace(" ", "!!\n")
    misspelled = QUESTION.replace("river", "rivr").replace("bridges", "bridgess")
    texts = [
        f"\U0001f600 {QUESTION} Yes.",
        reformatted,
        misspelled,
        f"{LONG_TEXT} {QUESTION}",
    ]
    texts += [QUESTION[:38], QUESTION[38:]]
    leaks = collect_by_doc_id(
        find_leaks(documents(spark, texts), benchmark(spark, (4, QUESTION))), "leaks"
    )
    assert [[leak["edits"] for leak in doc_leaks] for doc_leaks in leaks] == [
        [0],
        [0],
        [2],
        [0],
        [],
        [],
    ]
    for text, (leak,) in ((texts[0], leaks[0]), (texts[3], leaks[3])):
        assert (leak["item_id"], text[leak["start"] : leak["end"]]) == (
            4,
            QUESTION[:-1],
        )


def test_finds_excerpts_starting_at_any_offset(spark):
    item = "".join(random.Random(0).choices("abcdefghij", k=250))
    excerpts = [item[start : start + 80] for start in range(171)]
    docs_df = documents(spark, [f"So: {excerpt}, we hear." for excerpt in excerpts])
    leaks = collect_by_doc_id(find_leaks(docs_df, benchmark(spark, (1, item))), "leaks")
    assert all(
        {"start": 4, "end": 84, "item_id": 1, "edits": 0} in doc_leaks
        for doc_leaks in leaks
    )


def test_reports_minimum_edit_distance_across_windows(spark):
    rng = random.Random(1)
    item = "".join(rng.choices("abcd", k=170))
    excerpts = [item[start : start + rng.randint(72, 95)] for start in range(0, 96, 2)]
    texts = [
        add_typos(excerpt, rng.randint(0, 14), rng, "abcd") for excerpt in excerpts
    ]
    min_distances = [
        min(substring_edit_distance(item[i : i + 80], text) for i in range(91))
        for text in texts
    ]
    assert 10 < sum(n <= 8 for n in min_distances) < len(texts)
    leaks = collect_by_doc_id(
        find_leaks(documents(spark, texts), benchmark(spark, (1, item))), "leaks"
    )
    actual = [
        min((leak["edits"] for leak in doc_leaks), default=None) for doc_leaks in leaks
    ]
    assert actual == [n if n <= 8 else None for n in min_distances]


def test_leaks_are_independent_of_benchmark_block_size(spark):
    items = [(seed, generate_text(seed, 40)) for seed in range(4)]
    texts = [f"{generate_text(9, 50)} {text[30:170]}" for _, text in items] * 2 + [
        generate_text(8, 900),
        None,
    ]
    docs_df, items = documents(spark, texts), benchmark(spark, *items)
    single_block_df = find_leaks(docs_df, items)
    assert "Exchange" not in get_physical_plan(single_block_df)
    leaked_item_ids = [
        {leak["item_id"] for leak in leaks}
        for leaks in collect_by_doc_id(single_block_df, "leaks")
    ]
    assert leaked_item_ids == [{0}, {1}, {2}, {3}] * 2 + [set(), set()]
    assert collect_sorted_tuples(
        find_leaks(docs_df, items, LeakRule(block_passages=6))
    ) == collect_sorted_tuples(single_block_df)


def test_preserves_clean_rows_with_edge_case_items_and_texts(spark):
    benchmark_df = benchmark(
        spark, (1, None), (2, ""), (3, "one"), (None, QUESTION), (None, QUESTION)
    )
    docs_df = with_conflicting_columns(
        documents(spark, [QUESTION, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS])
    )
    assert collect_sorted_tuples(
        drop_contaminated(docs_df, benchmark_df)
    ) == collect_sorted_tuples(docs_df.filter("doc_id > 0"))
    assert drop_contaminated(docs_df, benchmark(spark)).count() == docs_df.count()


def test_reports_duplicate_passage_under_lowest_item_id(spark):
    benchmark_df = benchmark(spark, (8, QUESTION), (3, QUESTION.lower()))
    ((leak,),) = collect_by_doc_id(
        find_leaks(documents(spark, [QUESTION * 2]), benchmark_df), "leaks"
    )
    assert (leak["item_id"], leak["start"]) == (3, 0)


def test_rejects_qgram_size_that_would_miss_matches():
    with pytest.raises(ValueError, match="loses"):
        LeakRule(q=11)


def test_flags_exactly_the_documents_containing_benchmark_items(spark, shop):
    items = [
        " ".join(row["text"].lower().split())
        for row in read_input_rows(shop, "benchmark")
    ]
    texts = [
        " ".join(row["text"].lower().split())
        for row in read_input_rows(shop, "documents")
    ]
    expected = [any(item in text for item in items) for text in texts]
    assert any(expected)
    assert (
        collect_by_doc_id(queries.benchmark_leaks(spark, shop), "contaminated")
        == expected
    )
