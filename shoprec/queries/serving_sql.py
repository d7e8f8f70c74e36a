"""DuckDB reference SQL for the `serving` queries."""

from shoprec.queries.common_sql import (
    CACHE_CTE,
    NETWORK_SCORES_CTE,
    PARSED_LINES_CTE,
    POPULARITY,
    STORED_ENTRIES_CTE,
)

_REQUESTS_CTE = f"""{CACHE_CTE},
requests AS (
    SELECT *, greatest(coalesce(top_k, 10), 0) AS k,
           (SELECT if(expires_ms > r.requested_ms, entries, NULL) FROM writes
            WHERE cache_key = 'recs:als:' || r.user_id AND written_ms <= r.requested_ms
            ORDER BY written_ms DESC, write_id DESC LIMIT 1) AS personal,
           (SELECT if(expires_ms > r.requested_ms, entries, NULL) FROM writes
            WHERE cache_key = 'recs:cold_start' AND written_ms <= r.requested_ms
            ORDER BY written_ms DESC, write_id DESC LIMIT 1) AS popular
    FROM (SELECT DISTINCT * FROM rec_requests) AS r)"""

_NETWORK_LISTS_CTE = f"""{NETWORK_SCORES_CTE},
network_lists AS (
    SELECT user_id, list(struct_pack(asin := parent_asin, score := round_even(score, 4))
                         ORDER BY score DESC, item_idx) AS ranked
    FROM network_scores GROUP BY user_id)"""

_RESPONSE_COLUMNS = """
list_transform(entries, lambda e: e.asin) AS asins,
list_transform(entries, lambda e: e.score) AS scores, len(entries)::INT AS n_items"""

DECODED_LISTS = f"""
WITH {STORED_ENTRIES_CTE}
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY stored_position))::INT AS position,
       parent_asin, score
FROM stored_entries"""

# The payload is excluded because the same list has many valid JSON serializations.
EXPORTED_ENTRIES = f"""
WITH {STORED_ENTRIES_CTE}, {POPULARITY}
SELECT 'recs:als:' || user_id AS cache_key, asins, scores, 604800::BIGINT AS ttl_seconds
FROM decoded
UNION ALL
SELECT 'recs:cold_start', coalesce(list(parent_asin ORDER BY position), []),
       coalesce(list(round_even(score, 4) ORDER BY position), []), 604800
FROM popular WHERE position <= 100"""

UPSERTED_ENTRIES = f"""
WITH {CACHE_CTE}, {STORED_ENTRIES_CTE},
exported AS (SELECT 'recs:als:' || user_id AS cache_key, asins FROM decoded)
SELECT cache_key, if(is_live, 'replaced', 'added') AS action,
       (SELECT max(written_ms) FROM cache_writes) + 604800000 AS expires_ms, asins
FROM exported LEFT JOIN last_writes USING (cache_key)
UNION ALL
SELECT cache_key, 'kept', expires_ms,
       if(starts_with(cache_key, 'recs:'), list_transform(entries, lambda e: e.asin), NULL)
FROM last_writes ANTI JOIN exported USING (cache_key) WHERE is_live"""

CACHE_COVERAGE = f"""
WITH {CACHE_CTE}
SELECT user_id,
       CASE WHEN cache_key IS NULL THEN 'never' WHEN NOT is_live THEN 'expired'
            WHEN entries IS NULL THEN 'unreadable' ELSE 'live' END AS status,
       coalesce(n_writes, 0) AS n_writes, expires_ms,
       if(is_live, len(entries), NULL)::INT AS n_items
FROM model_users LEFT JOIN last_writes ON cache_key = 'recs:als:' || user_id"""

CACHED_LIST_ITEMS = f"""
WITH {CACHE_CTE}
SELECT cache_key[10:] AS user_id, generate_subscripts(entries[:10], 1)::INT AS position,
       unnest(entries[:10], recursive := true)
FROM last_writes WHERE is_live AND starts_with(cache_key, 'recs:als:')"""

SERVING_STATS = f"""
WITH {CACHE_CTE}
SELECT (SELECT count(*) FROM model_users) AS n_users,
       (SELECT count(*) FROM model_products) AS n_items,
       (SELECT max(written_ms) FROM cache_writes) AS as_of_ms,
       count(*) AS n_keys, count(*) FILTER (starts_with(cache_key, 'recs:als:')) AS n_user_keys,
       count(*) FILTER (cache_key = 'recs:cold_start') > 0 AS has_popular
FROM last_writes WHERE is_live"""

REQUEST_RESPONSES = f"""
WITH {_REQUESTS_CTE}, {_NETWORK_LISTS_CTE}
SELECT request_id, user_id,
       CASE WHEN personal IS NOT NULL THEN 'als' WHEN ranked IS NOT NULL THEN 'neural'
            WHEN popular IS NOT NULL THEN 'cold_start' ELSE 'none' END AS source, {_RESPONSE_COLUMNS}
FROM (SELECT *, coalesce(personal, ranked, popular, [])[:k] AS entries
      FROM requests LEFT JOIN network_lists USING (user_id) WHERE endpoint = 'recommendations')"""

OUTCOMES_BY_SOURCE = f"""
WITH {PARSED_LINES_CTE},
asked AS (
    SELECT DISTINCT request_id, requested_ms, coalesce(top_k, 10) AS k FROM rec_requests),
judged AS (
    SELECT request_id, source, k, nullif(count(ts_ms), 0) AS n_relevant,
           count(DISTINCT parent_asin) FILTER (list_contains(asins, parent_asin)) AS hits
    FROM ({REQUEST_RESPONSES}) AS answers JOIN asked USING (request_id)
    LEFT JOIN delivered
         ON delivered.user_id = answers.user_id AND rating >= 4 AND ts_ms > requested_ms
    WHERE k >= 1 GROUP BY ALL)
SELECT source, count(*) AS n_requests, count(n_relevant) AS n_evaluated,
       sum(hits)::BIGINT AS n_hits, avg(hits / k) FILTER (n_relevant > 0) AS precision_at_k,
       avg(hits / n_relevant) AS recall_at_k
FROM judged GROUP BY source"""

RESPONSES_WITHOUT_NETWORK = f"""
WITH {_REQUESTS_CTE}
SELECT request_id, user_id,
       CASE WHEN personal IS NOT NULL THEN 'als'
            WHEN popular IS NOT NULL THEN 'cold_start' ELSE 'none' END AS source, {_RESPONSE_COLUMNS}
FROM (SELECT *, coalesce(personal, popular, [])[:k] AS entries
      FROM requests WHERE endpoint = 'recommendations')"""

POPULAR_RESPONSES = f"""
WITH {_REQUESTS_CTE}
SELECT request_id, 'anonymous' AS user_id, if(popular IS NULL, 'none', 'cold_start') AS source,
       {_RESPONSE_COLUMNS}
FROM (SELECT *, coalesce(popular, [])[:k] AS entries FROM requests WHERE endpoint = 'popular')"""

STATS_RESPONSES = """
SELECT request_id, requested_ms, (SELECT count(*) FROM model_users) AS n_users,
       (SELECT count(*) FROM model_products) AS n_items,
       (SELECT count(*) FILTER (expires_ms > requested_ms)
        FROM (SELECT arg_max(written_ms + 1000 * ttl_seconds, (written_ms, write_id)) AS expires_ms
              FROM cache_writes WHERE written_ms <= requested_ms GROUP BY cache_key)) AS n_keys
FROM (SELECT DISTINCT * FROM rec_requests WHERE endpoint = 'stats')"""

DAILY_SOURCE_MIX = f"""
WITH {_REQUESTS_CTE}
SELECT *, n_requests / sum(n_requests) OVER (PARTITION BY request_date) AS share
FROM (SELECT epoch_ms(requested_ms)::DATE AS request_date,
             CASE WHEN personal IS NOT NULL THEN 'als' WHEN user_idx IS NOT NULL THEN 'neural'
                  WHEN popular IS NOT NULL THEN 'cold_start' ELSE 'none' END AS source,
             count(*) AS n_requests, count(DISTINCT user_id) AS n_users
      FROM requests LEFT JOIN model_users USING (user_id)
      WHERE endpoint = 'recommendations' GROUP BY ALL)"""

RESPONSES_FOR_ALL_USERS = f"""
WITH {POPULARITY}, {STORED_ENTRIES_CTE}, {_NETWORK_LISTS_CTE}
SELECT *, len(asins)::INT AS n_items
FROM (SELECT user_id,
             CASE WHEN decoded.asins IS NOT NULL THEN 'als' WHEN ranked IS NOT NULL THEN 'neural'
                  ELSE 'cold_start' END AS source,
             coalesce(decoded.asins, list_transform(ranked, lambda e: e.asin),
                      (SELECT list(parent_asin ORDER BY position) FROM popular), [])[:10] AS asins,
             coalesce(decoded.scores, list_transform(ranked, lambda e: e.score),
                      (SELECT list(round_even(score, 4) ORDER BY position) FROM popular),
                      [])[:10] AS scores
      FROM (SELECT DISTINCT user_id FROM identified)
      LEFT JOIN decoded USING (user_id) LEFT JOIN network_lists USING (user_id))"""
