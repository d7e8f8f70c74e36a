"""Statistical tests for whether a string is uniformly random in its encoding, as Spark expressions.

Keys and tokens pass these tests. Identifiers, paths, counters and padding fail them.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoprec.llm.expressions import let

# Alphabets of common encodings, smallest first. All have an even number of symbols.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}
# Rules out numbers and plain words: requires a digit next to a letter, or a mid-word capital.
MIXED_CLASS_PATTERN = "[0-9][A-Za-z]|[A-Za-z][0-9]|[a-z][A-Z]"
# Normal tail approximation from Abramowitz and Stegun, formula 26.2.17.
TAIL_SCALE = 0.2316419
TAIL_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def detect_encoding(token: Column) -> Column:
    """Return the name of the smallest alphabet covering the token; null for numbers and words."""
    matches = (
        F.when(F.btrim(token, F.lit(ALPHABETS[name])) == "", name) for name in ALPHABETS
    )
    return F.when(token.rlike(MIXED_CLASS_PATTERN), F.coalesce(*matches))


def run_randomness_tests(token: Column, encoding: Column) -> Column:
    """Return the p-values `symbols`, `classes`, `runs` and `serial`. Small values mean non-random.

    The first two are chi-squared uniformity tests: over individual symbols, and over character
    classes (lowercase, uppercase, other), which has more power on short tokens. `runs` counts
    transitions between the lower and upper half of the alphabet, and `serial` measures the lag-1
    autocorrelation of the symbols.
    """
    alphabets = F.create_map(
        *(F.lit(part) for entry in ALPHABETS.items() for part in entry)
    )

    def compute_p_values(alphabet: Column) -> Column:
        midpoint = (F.length(alphabet) + 1) / 2
        centred = F.transform(
            F.split(token, ""), lambda c: F.position(c, alphabet) - midpoint
        )
        return let(
            let(centred, _adjacent_products),
            lambda products: F.struct(
                _symbol_uniformity_test(token, alphabet).alias("symbols"),
                _class_uniformity_test(token, alphabet).alias("classes"),
                _runs_test(products).alias("runs"),
                _serial_correlation_test(products, F.length(alphabet)).alias("serial"),
            ),
        )

    return let(F.try_element_at(alphabets, encoding), compute_p_values)


def combined_p_value(p_values: Column) -> Column:
    """Combine `run_randomness_tests` p-values by Bonferroni correction, valid under dependence."""
    min_p_value = let(
        p_values, lambda p: F.least(p["symbols"], p["classes"], p["runs"], p["serial"])
    )
    return F.least(4 * min_p_value, F.lit(1.0))


def normal_tail(z: Column) -> Column:
    """Return the probability that a standard normal variable exceeds `z`."""

    def evaluate_polynomial(t: Column) -> Column:
        total = F.lit(0.0)
        for coefficient in reversed(TAIL_COEFFICIENTS):
            total = (total + coefficient) * t
        return total

    def survival_function(x: Column) -> Column:
        density = F.exp(-x * x / 2) / F.sqrt(2 * F.pi())
        upper_tail = density * let(1 / (1 + TAIL_SCALE * F.abs(x)), evaluate_polynomial)
        return F.abs((x < 0).cast("double") - upper_tail)

    return let(z, survival_function)


def chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Return the chi-squared upper-tail probability, using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * dof)
    return normal_tail((F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _adjacent_products(values: Column) -> Column:
    return F.transform(
        F.slice(values, 2, F.size(values)), lambda x, i: x * F.get(values, i)
    )


def _symbol_uniformity_test(token: Column, alphabet: Column) -> Column:
    n = F.octet_length(token)
    k = F.octet_length(alphabet)
    counts = F.transform(
        F.split(alphabet, ""), lambda c: n - F.octet_length(F.replace(token, c))
    )
    return chi_squared_tail(
        _array_sum(F.transform(counts, lambda count: count**2)) * k / n - n, k - 1
    )


def _class_uniformity_test(token: Column, alphabet: Column) -> Column:
    def count_by_class(text: Column) -> Column:
        return F.array(
            *(F.regexp_count(text, F.lit(c)) for c in ("[a-z]", "[A-Z]", "[^A-Za-z]"))
        )

    def chi_squared_term(observed: Column, class_size: Column) -> Column:
        expected = class_size / F.octet_length(alphabet) * F.octet_length(token)
        return F.try_divide((observed - expected) ** 2, expected)

    terms = F.array_compact(
        F.zip_with(count_by_class(token), count_by_class(alphabet), chi_squared_term)
    )
    return let(
        terms, lambda terms: chi_squared_tail(_array_sum(terms), F.size(terms) - 1)
    )


def _runs_test(products: Column) -> Column:
    n_sign_changes = F.size(F.filter(products, lambda product: product < 0))
    n = F.size(products)
    return 2 * normal_tail(
        F.greatest(F.abs(2 * n_sign_changes - n) - 1, F.lit(0)) / F.sqrt(n)
    )


def _serial_correlation_test(products: Column, n_symbols: Column) -> Column:
    variance = (n_symbols * n_symbols - 1) / 12
    return 2 * normal_tail(
        F.abs(_array_sum(products)) / variance / F.sqrt(F.size(products))
    )
