"""Test text deobfuscation and toxicity scoring. All insults and obfuscations are synthetic."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from shoprec.llm import deobfuscation, queries, toxicity
from shoprec.llm.tables import SCHEMAS, in_fold, read_table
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

NON_TOXIC_WORDS = "you are a good friend and we all like the little book that i will sell well".split()
TOXIC_WORDS = ["idiot", "stupid", "loser", "worthless"]


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    texts = [
        rng.choices(NON_TOXIC_WORDS, k=20) + [TOXIC_WORDS[i // 2 % 4]] * (i % 2)
        for i in range(400)
    ]
    labels = [(i, None, i % 2) for i in range(400)] + [
        (None, 1, 1),
        (0, 1, None),
        (1, 1, 0),
    ]
    documents_df = with_conflicting_columns(documents(spark, [*map(" ".join, texts)]))
    return documents_df, with_conflicting_columns(
        create_local_df(spark, labels, SCHEMAS["labels"])
    )


@pytest.fixture(scope="module")
def model(corpus):
    return toxicity.fit_toxicity_model(*corpus)


@pytest.mark.parametrize(
    "written, meant",
    [
        ("you 1d10t!", "you idiot!"),
        ("a 1053r and $tup!d", "a loser and stupid"),
        ("you i d i o t and friend", "you idiot and friend"),
        ("w.o.r.t.h.l.e.s.s book", "worthless book"),
        ("stuuuupiiiid goooood", "stupid good"),
        ("5 t u p 1 d", "stupid"),
        ("wor+h|ess idiiot", "worthless idiot"),
        (
            "We sell 1053 books, well!!! $5 | 1 2 3",
            "We sell 1053 books, well!!! $5 | 1 2 3",
        ),
    ],
)
def test_restores_obfuscated_words_and_preserves_plain_text(model, written, meant):
    assert model.restorer.restore(pa.array(["a", written, ""])).to_pylist() == [
        "a",
        meant,
        "",
    ]


def test_viterbi_finds_minimum_cost_path(model):
    def path_cost(path):
        total = sum(penalty for _, penalty in path)
        history = 0
        for code_point in [
            *(code_point for code_point, _ in path if code_point >= 0),
            ord(" "),
        ]:
            symbol = deobfuscation._encode_symbol(chr(code_point))
            total += model.restorer.costs[history * 32 + symbol]
            history = (history * 32 + symbol) % 32**3 if symbol else 0
        return total

    rng = random.Random(1)
    words = [
        "".join(rng.choices("1100$!.ssiilodt", k=rng.randint(1, 7))) for _ in range(150)
    ]
    lengths = np.array([len(word) for word in words])
    candidates, penalties = deobfuscation._lattice(
        np.array([*map(ord, "".join(words))]), lengths
    )
    decoded = model.restorer._viterbi(candidates, penalties, lengths)
    for positions in np.split(np.arange(lengths.sum()), lengths.cumsum()[:-1]):
        word_lattice = [
            {c: p for c, p in zip(candidates[i], penalties[i]) if p < np.inf}
            for i in positions
        ]
        actual = path_cost(
            [
                (code_point, options[code_point])
                for code_point, options in zip(decoded[positions], word_lattice)
            ]
        )
        assert actual == pytest.approx(
            min(map(path_cost, product(*(options.items() for options in word_lattice))))
        )


def test_toxicity_score_is_invariant_to_obfuscation_and_text_length(spark, model):
    texts = [
        "you idiot",
        "you 1d10t",
        "YOU I D I O T",
        f"{LONG_TEXT} idiooooot",
        "you friend",
    ]
    *toxic_scores, non_toxic_score = collect_by_doc_id(
        toxicity.score_toxicity(documents(spark, texts), model), "score"
    )
    assert toxic_scores == pytest.approx([toxic_scores[0]] * 4)
    assert toxic_scores[0] > 0.9 and non_toxic_score < 0.05


def test_non_toxic_words_in_heavily_duplicated_toxic_text_score_low(spark):
    texts = ["the idiot sells turnips"] * 300 + ["you idiot", *["you friend"] * 9] * 40
    texts += ["the friend sells turnips"] * 3
    labels = [(i, None, int("idiot" in text)) for i, text in enumerate(texts)]
    labels = create_local_df(spark, labels, SCHEMAS["labels"])
    fitted_model = toxicity.fit_toxicity_model(documents(spark, texts), labels)
    toxic_score, non_toxic_score = fitted_model.scores(
        pa.array(["an idiot", "who sells turnips"])
    ).to_pylist()
    assert toxic_score > 0.9 and non_toxic_score < 0.05


@pytest.mark.parametrize(
    "ending, n_each", [("", 4), (" {}", 10)], ids=["exact", "near"]
)
def test_duplicates_of_long_toxic_text_do_not_mask_other_toxic_words(
    spark, ending, n_each
):
    # Duplicates of this synthetic 1,500-word toxic text make up a third of the labeled rows.
    long_toxic_text = (
        generate_text(0, 1499, " ".join(map("".join, product("bdgkmnprvz", "aeiou"))))
        + " idiot"
    )
    rng = random.Random(0)
    insults = TOXIC_WORDS * n_each
    texts = [long_toxic_text + ending.format(i) for i in range(200)]
    texts += [
        " ".join(rng.choices(NON_TOXIC_WORDS, k=20) + insults[i : i + 1])
        for i in range(400)
    ]
    labels = [(i, None, int(i < 200 + len(insults))) for i in range(600)]
    labels = create_local_df(spark, labels, SCHEMAS["labels"])
    fitted_model = toxicity.fit_toxicity_model(documents(spark, texts), labels)
    assert (
        min(fitted_model.scores(pa.array([long_toxic_text, *TOXIC_WORDS])).to_pylist())
        > 0.5
    )
    non_toxic_texts = [
        long_toxic_text.removesuffix(" idiot"),
        " ".join(NON_TOXIC_WORDS),
    ]
    assert max(fitted_model.scores(pa.array(non_toxic_texts)).to_pylist()) < 0.05


def test_edge_case_texts_score_as_non_toxic(spark, model):
    df = documents(spark, EDGE_CASE_TEXTS * 2).withColumnRenamed("source", "score")
    (score,) = set(collect_by_doc_id(toxicity.score_toxicity(df, model), "score"))
    assert 0 <= score < 0.05
    restored = collect_by_doc_id(
        deobfuscation.deobfuscate_texts(df, model.restorer), "restored"
    )
    assert restored[:8] == [text or "" for text in EDGE_CASE_TEXTS[:8]]


def test_model_learns_toxic_words_from_small_training_sample(corpus, model):
    sampled_model = toxicity.fit_toxicity_model(*corpus, max_train_rows=150)
    insults = pa.array(TOXIC_WORDS)
    assert (
        0.7
        < min(sampled_model.scores(insults).to_pylist())
        < min(model.scores(insults).to_pylist())
    )


@pytest.mark.parametrize(
    "kept, low, high", [("false", 0, 0), ("toxic = 0", 0, 0), ("toxic = 1", 0.9, 1)]
)
def test_empty_or_single_class_labels_yield_constant_score(corpus, kept, low, high):
    documents_df, labels_df = corpus
    scored_df = toxicity.score_toxicity(
        documents_df, toxicity.fit_toxicity_model(documents_df, labels_df.filter(kept))
    )
    (score,) = set(collect_by_doc_id(scored_df, "score"))
    assert low <= score <= high


def test_held_out_precision_and_recall_meet_threshold(spark, large_shop):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_input_rows(large_shop, "labels")
    }
    rows = queries.toxicity_scores(spark, large_shop).filter("held_out").collect()
    y_true, y_pred = np.array(
        [(labels[r.doc_id], r.predicted) for r in rows if r.doc_id in labels]
    ).T
    assert y_true.sum() > 100
    assert y_true @ y_pred >= 0.88 * max(y_true.sum(), y_pred.sum())


def test_model_is_robust_to_obfuscations_unseen_in_training(spark, large_shop):
    labels_df = read_table(spark, large_shop, "labels").filter(~in_fold(2, 4))
    model = toxicity.fit_toxicity_model(
        read_table(spark, large_shop, "documents"), labels_df
    )
    rng = random.Random(0)
    substitutions = dict(zip("aeiostl", ["4@", "3", "1!", "0", "5$", "7+", "1|"]))
    obfuscators = [
        lambda word: "".join(rng.choice(c + substitutions.get(c, "")) for c in word),
        lambda word: rng.choice(" .-_").join(word),
        lambda word: "".join(c * rng.choice([1, 1, 3, 5]) for c in word),
    ]
    for obfuscate in obfuscators:
        for words, low, high in [(TOXIC_WORDS, 0.95, 1), (NON_TOXIC_WORDS, 0, 0.02)]:
            texts = [
                " and ".join(map(obfuscate, rng.sample(words, 2))) for _ in range(200)
            ]
            assert (
                low <= np.mean(model.scores(pa.array(texts)).to_numpy() >= 0.3) <= high
            )
