"""Helpers for building small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq

from shoprec.llm.tables import SCHEMAS
from shoprec.session import create_local_df
from shoprec.sources.inputs import get_input_path

LONG_TEXT = "some words come again and again " * 40_000 + "until the very end"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "One",
    "one",
    "two  Words",
    "12345 !!!",
    "﻿Ärger mit İ und \U0001f600\x00 中文 字",
    "x" * 5000,
    LONG_TEXT,
]
MANY_PARTITIONS_SETTINGS = {
    "spark.sql.shuffle.partitions": 16,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
# Column names that the operators and queries use internally.
CONFLICTING_COLUMNS = """id fields secrets leaks row_key text_key more_leaks root block label norm link count
    fingerprint component_id is_first held_out payload content passage vector number position"""


def documents(spark, texts, langs=None):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    langs = langs or [None] * len(texts)
    rows = [
        (i, text, lang, None, None) for i, (text, lang) in enumerate(zip(texts, langs))
    ]
    return create_local_df(spark, rows, SCHEMAS["documents"])


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS.split())
    )


def collect_by_doc_id(df, column):
    """Collect the values of a column, ordered by ascending doc_id."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()


def generate_text(seed, n_words, syllables="ka lo mi ne tu ra so vi den par"):
    rng, syllables = random.Random(seed), syllables.split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def read_input_rows(data_dir, name):
    return pq.read_table(get_input_path(data_dir, name)).to_pylist()


def write_tables(spark, folder, **tables):
    """Write the given tables to `folder`, write all others as empty, and return the path."""
    for name, schema in SCHEMAS.items():
        df = create_local_df(spark, tables.get(name, []), schema)
        pq.write_table(
            with_conflicting_columns(df).toArrow(),
            Path(get_input_path(str(folder), name)),
        )
    return str(folder)
