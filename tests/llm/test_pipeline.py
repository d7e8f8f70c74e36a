"""Tests of the corpus pipeline, end to end and on edge-case or empty input. The password is fake."""

import pytest

import corpus_pipeline
from shoprec.llm import pieces, queries
from shoprec.llm.tables import SCHEMAS
from shoprec.session import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
    write_tables,
)
from tests.support import collect_sorted_tuples

EDGE_CASE_ROWS = [
    (i, text, f"lang{i}", None, None) for i, text in enumerate(EDGE_CASE_TEXTS)
]
EDGE_CASE_ROWS += [EDGE_CASE_ROWS[3], (None, "one more", None, None, None)]


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    clean_texts = [generate_text(seed, 2000) for seed in range(5)]
    benchmark_text = generate_text(9, 40)
    texts = [
        *clean_texts[:3],
        "1234 5678",
        None,
        clean_texts[0],
        f"{clean_texts[1]} more",
        f"{clean_texts[3]} {benchmark_text}",
    ]
    texts.append(f"{clean_texts[4]} password=hunter22")
    rows = [(i, text, "aa", "web", len(text or "")) for i, text in enumerate(texts)]
    data_dir = write_tables(
        spark, tmp_path, documents=rows, benchmark=[(1, benchmark_text)]
    )
    decoded_df = pieces.decode_ids(
        corpus_pipeline.run(spark, data_dir), pieces.load_model()
    )
    expected_docs = [
        *enumerate(clean_texts[:3]),
        (8, f"{clean_texts[4]} password=[SECRET]"),
    ]
    actual = sorted(
        collect_sorted_tuples(
            decoded_df.select("doc_id", "text", "n_chars", "source", "secrets")
        )
    )
    assert actual == [(i, text, len(text), "web", "mine") for i, text in expected_docs]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("position, n_kept", [*enumerate([8, 8, 12, 12, 12])])
def test_each_stage_accepts_raw_input(spark, small_shop, rows, position, n_kept):
    docs_df = with_conflicting_columns(
        create_local_df(spark, rows, SCHEMAS["documents"])
    )
    result_df = corpus_pipeline.STAGES[position][1](spark, docs_df, small_shop)
    assert len(result_df.toArrow()) == (n_kept if rows else 0)
    if position < len(corpus_pipeline.STAGES) - 1:
        assert result_df.dtypes == docs_df.dtypes


def test_invalid_utf8_passes_through_all_stages(spark, small_shop):
    invalid_utf8_expr = "string(x'6F6E6520FFC320747776')"
    docs_df = spark.sql(
        f"SELECT 1L AS doc_id, {invalid_utf8_expr} AS text, 'aa' AS lang, map(1, 2) AS `a.b`"
    )
    for _, stage in corpus_pipeline.STAGES:
        docs_df = stage(spark, docs_df, small_shop)
    assert collect_sorted_tuples(docs_df.select("doc_id", "`a.b`", "round_trip")) == [
        (1, {1: 2}, True)
    ]
