"""Tests of language identification against a NumPy reference and held-out labels."""

import hashlib
import random
import re
from collections import Counter
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from shoprec.llm import language, queries
from shoprec.llm.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    generate_text,
    read_input_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_tuples

SYLLABLES = {"aa": "ka lo mi ne tu", "bb": "sch ung ber eit pf", "cc": "жи ла по ст ов"}


@pytest.fixture(scope="module")
def labelled(spark):
    langs = [*SYLLABLES] * 5
    texts = [
        generate_text(seed, 80, SYLLABLES[lang]) for seed, lang in enumerate(langs)
    ]
    return documents(
        spark, [*texts, None, "42", "no label"], [*langs, "dd", "dd", None]
    )


@pytest.fixture(scope="module")
def model(labelled):
    return language.fit_language_model(labelled)


def test_profile_matches_reference_trigram_hypervector():
    def letter_vector(letter, n_rotations):
        hash_bytes = np.frombuffer(
            hashlib.shake_128(f"0:{ord(letter)}".encode()).digest(16), np.uint8
        )
        return np.roll(
            1 - 2 * np.unpackbits(hash_bytes, bitorder="little").astype(int),
            8 * n_rotations,
        )

    text = "Ça, c'est 1 TEST!  " + generate_text(0, 20_000)
    letters = re.sub(r"[\W\d]+", " ", f" {text.lower()} ")
    trigrams = Counter(zip(letters, letters[1:], letters[2:]))
    expected = sum(
        round(n**0.5) * letter_vector(a, 2) * letter_vector(b, 1) * letter_vector(c, 0)
        for (a, b, c), n in trigrams.items()
    )
    _, profile = language.Profiler(128).profiles(pa.array(["before", text]))
    assert profile.vector.tolist() == expected.tolist()
    assert profile.n_trigrams == sum(round(n**0.5) for n in trigrams.values())


def test_predicts_language_of_held_out_documents(spark, shop):
    labels = {row["doc_id"]: row["lang"] for row in read_input_rows(shop, "documents")}
    held_out = queries.language_predictions(spark, shop).filter("held_out").collect()
    assert len(held_out) > 150
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) >= 0.98


def test_fit_ignores_invalid_rows_and_partitioning(labelled, model):
    assert model.languages == ["aa", "bb", "cc"]
    refit_model = language.fit_language_model(
        with_conflicting_columns(labelled).repartition(5)
    )
    assert np.array_equal(refit_model.prototypes, model.prototypes)


def test_prediction_uses_the_full_text(spark, model):
    text = (
        generate_text(1, 500, SYLLABLES["aa"])
        + " "
        + generate_text(2, 200_000, SYLLABLES["cc"])
    )
    predictions_df = language.identify_languages(documents(spark, [text]), model)
    assert collect_by_doc_id(predictions_df, "lang_pred") == ["cc"]
    assert "Exchange" not in get_physical_plan(predictions_df)


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = language.identify_languages(
        documents(spark, EDGE_CASE_TEXTS * 2), model
    ).collect()
    for row in rows:
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        assert 0 <= row.score <= 1
    assert len({(row.text, row.lang_pred, row.score) for row in rows}) == len(
        EDGE_CASE_TEXTS
    )


def test_breaks_ties_alphabetically_by_language(spark):
    duplicates_df = documents(spark, ["same text", "same text"], ["zz", "mm"])
    predictions_df = language.identify_languages(
        duplicates_df, language.fit_language_model(duplicates_df)
    )
    assert collect_by_doc_id(predictions_df, "lang_pred") == ["mm", "mm"]


def test_filter_drops_unknown_scripts_and_preserves_other_rows(spark, model):
    texts = ["kalo mine", "συν τον κόσμο και άλλα λόγια", "$$$ 123", None]
    docs_df = with_conflicting_columns(documents(spark, texts))
    assert collect_sorted_tuples(
        language.filter_known_languages(docs_df, model)
    ) == collect_sorted_tuples(docs_df.filter("doc_id = 0"))


def test_filter_drops_unknown_languages_in_known_script_but_keeps_short_and_mixed_texts(
    spark, shop
):
    corpus_df = read_table(spark, shop, "documents")
    model = language.fit_language_model(corpus_df)
    assert (
        language.filter_known_languages(corpus_df, model).count() == corpus_df.count()
    )

    samples = {row["lang"]: row["text"] for row in read_input_rows(shop, "documents")}
    gibberish = "".join(random.Random(0).choices(ascii_lowercase + "    ", k=5000))
    unknown_lang_text = generate_text(
        0, 500, "ssa kko inen lla tta yy hei suo mi nen ja ter"
    )
    docs_df = documents(
        spark, [" ".join(samples.values()), "Of the.", gibberish, unknown_lang_text]
    )
    assert language.filter_known_languages(docs_df, model, min_fit=0).count() == 4
    filtered_df = language.filter_known_languages(docs_df, model)
    assert sorted(row.doc_id for row in filtered_df.collect()) == [0, 1]
    assert len(set(re.findall(r"pythonUDF\d+", get_physical_plan(filtered_df)))) == 1


def test_model_fit_on_empty_table_predicts_undetermined(spark):
    empty_model = language.fit_language_model(documents(spark, []))
    docs_df = documents(spark, ["word", "1"])
    assert collect_by_doc_id(
        language.identify_languages(docs_df, empty_model), "lang_pred"
    ) == ["und", "und"]
    assert collect_by_doc_id(
        language.filter_known_languages(docs_df, empty_model), "text"
    ) == ["word"]


def test_fit_rejects_too_many_languages(spark):
    docs_df = spark.range(language.MAX_LANGUAGES + 1).selectExpr(
        "string(id) AS lang", "'a' AS text"
    )
    with pytest.raises(ValueError, match="languages"):
        language.fit_language_model(docs_df)
