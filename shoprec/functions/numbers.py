"""Numeric column expressions shared by profiles, rankings and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_STARS = 5.0
SCORE_SCALE = 1e4
PLAIN_PRICE_PATTERN = r"\A *[0-9]+(\.[0-9]+)? *\z"


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide in double precision, returning null where `denominator` is zero."""
    return F.try_divide(numerator.cast("double"), denominator)


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null where `total` is zero."""
    return ratio(part * 100.0, total)


def round_score(score: Column) -> Column:
    """Round a score to four decimals, half to even, for display and caching."""
    return F.rint(score.cast("double") * SCORE_SCALE) / SCORE_SCALE


def popularity_score(n_ratings: Column, mean_rating: Column) -> Column:
    """Weight the rating count by the mean rating as a fraction of `MAX_STARS`."""
    return n_ratings * mean_rating / MAX_STARS


def parse_price(text: Column) -> Column:
    """Parse a plain decimal price. Return null for anything else, such as 'from 9.99'."""
    text = text.cast("string")
    return F.when(text.rlike(PLAIN_PRICE_PATTERN), text.try_cast("double"))


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two arrays, summing left to right in double precision."""
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def position_checksum(vector: Column) -> Column:
    """Compute an order-sensitive checksum: the sum of squares weighted by 1-based position."""
    terms = F.transform(
        vector, lambda x, i: x.cast("double") * x.cast("double") * (i + 1)
    )
    return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)


def seeded_vector(length: int, low: float, high: float, *seed: Column) -> Column:
    """Generate uniform pseudo-random floats from `seed` alone, so task retries reproduce them."""

    def sample_uniform(position: Column) -> Column:
        fraction = F.xxhash64(*seed, position) / 2.0**64 + 0.5
        return (low + (high - low) * fraction).cast("float")

    return F.transform(F.sequence(F.lit(1), F.lit(length)), sample_uniform)
