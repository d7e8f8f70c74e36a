"""Recommendation lists, as ranked arrays of (asin, score) entries, and their cache format."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoprec.functions.numbers import round_score

# Cache format read by the online service: key names, TTL and entry schema.
USER_KEY_PREFIX = "recs:als:"
POPULAR_KEY = "recs:cold_start"
LIST_TTL_SECONDS = 604_800
ENTRIES_TYPE = "array<struct<asin:string,score:double>>"

STORED_LIST_LENGTH = 100
DEFAULT_TOP_K = 10


def user_key(user_id: Column) -> Column:
    """Build the cache key for a user's recommendations, or null if `user_id` is null."""
    return F.concat(F.lit(USER_KEY_PREFIX), user_id)


def user_id_from_key(cache_key: Column) -> Column:
    """Extract the user id from a user's cache key."""
    return F.substr(cache_key, F.lit(len(USER_KEY_PREFIX) + 1))


def make_entry(asin: Column, score: Column) -> Column:
    """Build an (asin, score) struct with the score rounded for publishing."""
    return F.struct(asin.alias("asin"), round_score(score).alias("score"))


def empty_entries() -> Column:
    """Return an empty array of type `ENTRIES_TYPE`."""
    return F.array().cast(ENTRIES_TYPE)


def collect_in_order(position: Column, value: Column) -> Column:
    """Aggregate a group's non-null values into an array ordered by `position`."""
    indexed_value = F.when(
        value.isNotNull(), F.struct(position.alias("position"), value.alias("value"))
    )
    return F.sort_array(F.collect_list(indexed_value))["value"]


def resolve_top_k(top_k: Column) -> Column:
    """Default a null `top_k` to `DEFAULT_TOP_K` and clamp negative values to zero."""
    return F.greatest(F.coalesce(top_k, F.lit(DEFAULT_TOP_K)), F.lit(0))


def expiry_time_ms(written_ms: Column, ttl_seconds: Column) -> Column:
    """Return the first epoch millisecond at which a write is expired; on overflow, it never is."""
    expires_ms = F.try_add(
        written_ms, F.try_multiply(ttl_seconds.cast("bigint"), F.lit(1000))
    )
    return F.coalesce(expires_ms, F.lit(2**63 - 1))
