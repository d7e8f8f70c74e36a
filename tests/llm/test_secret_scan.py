"""Test secret patterns against Python's re module, and randomness checks. All credentials are fake."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoprec.llm import queries, randomness
from shoprec.llm.randomness import ALPHABETS
from tests.llm.support import (
    documents,
    collect_by_doc_id,
)

ASSIGNMENT_PATTERN = (
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
RULES = [
    ("assign", ASSIGNMENT_PATTERN, 6),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]
NON_SECRET_TEXTS = [
    "Donaudampfschifffahrtsgesellschaft",
    "getElementsByTagNameAndAttributeValue2",
    "src/main/java/org/example/service/v2/handlers",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "ZZZZZZZZZZZZZZZZZZZZZZZZ1",
    "1g1g1g1g1g1g1g1g1g1g1g1g",
    "a-long-chain-of-plain-words",
]


def reference_spans(text):
    spans = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def generate_fake_key(seed, encoding, n_chars):
    return "".join(random.Random(seed).choices(ALPHABETS[encoding], k=n_chars))


def test_randomness_p_values_match_reference_formulas(spark):
    def two_sided_p_value(z):
        return math.erfc(abs(z) / 2**0.5)

    def chi_squared_p_value(observed, expected):
        statistic = sum((observed[key] - n) ** 2 / n for key, n in expected.items())
        x = np.linspace(statistic, statistic + 500, 500_000)
        half_dof = (len(expected) - 1) / 2
        return (
            np.trapezoid(x ** (half_dof - 1) * np.exp(-x / 2), x)
            / 2**half_dof
            / math.gamma(half_dof)
        )

    alphabet = ALPHABETS["base62"]
    tokens = [generate_fake_key(seed, "base62", 48) for seed in range(20)]
    p_values = randomness.run_randomness_tests(F.col("text"), F.lit("base62"))
    for token, actual in zip(
        tokens,
        collect_by_doc_id(documents(spark, tokens).withColumn("p", p_values), "p"),
    ):
        centered = np.array([alphabet.index(symbol) - 30.5 for symbol in token])
        lag_products = centered[1:] * centered[:-1]
        class_counts = Counter(
            symbol.islower() + 2 * symbol.isupper() for symbol in token
        )
        expected_class_counts = {0: 48 * 10 / 62, 1: 48 * 26 / 62, 2: 48 * 26 / 62}
        expected = {
            "symbols": chi_squared_p_value(
                Counter(token), dict.fromkeys(alphabet, 48 / 62)
            ),
            "classes": chi_squared_p_value(class_counts, expected_class_counts),
            "runs": two_sided_p_value(
                (abs(2 * (lag_products < 0).sum() - 47) - 1) / 47**0.5
            ),
            "serial": two_sided_p_value(
                lag_products.sum() / np.var(range(62)) / 47**0.5
            ),
        }
        assert actual == pytest.approx(expected, abs=0.015)


def test_detect_encoding_selects_smallest_matching_alphabet(spark):
    tokens = [
        *(generate_fake_key(0, name, 400) for name in ALPHABETS),
        "Plainword",
        "12345",
        "a1+_",
    ]
    df = documents(spark, tokens).withColumn(
        "encoding", randomness.detect_encoding(F.col("text"))
    )
    assert collect_by_doc_id(df, "encoding") == [*ALPHABETS, None, None, None]
