"""DuckDB reference SQL for the final results of the `streams` queries, computed in batch."""

from shoprec.queries.common_sql import (
    FACTOR_SCORES_CTE,
    IDENTIFIED_CTE,
    PARSED_LINES_CTE,
    POPULARITY,
    RATINGS_CTE,
    STORED_ENTRIES_CTE,
)

INGESTED_FILES = f"""
WITH {PARSED_LINES_CTE}
SELECT file_name, count(*) FILTER (reason IS NULL) AS n_accepted, count(reason) AS n_rejected,
       count(DISTINCT user_id) FILTER (reason IS NULL) AS n_users,
       sum(rating) FILTER (reason IS NULL) AS rating_sum,
       max(ts_ms) FILTER (reason IS NULL) AS last_ts_ms
FROM parsed WHERE reason IS DISTINCT FROM 'blank' GROUP BY file_name"""

WARM_USERS = f"""
WITH {IDENTIFIED_CTE}
SELECT user_id, min(ts_ms) AS first_ms, list(ts_ms ORDER BY ts_ms)[3] AS warm_ms,
       count(*) AS nb_ratings
FROM identified WHERE ts_ms IS NOT NULL GROUP BY user_id HAVING count(*) >= 3"""

PUBLISHED_POPULAR_LIST = f"""
WITH {POPULARITY}
SELECT position, parent_asin, nb_ratings, round_even(score, 4) AS score
FROM popular WHERE position <= 100"""

WEEKLY_POPULARITY = f"""
WITH {IDENTIFIED_CTE}
SELECT week_start,
       (row_number() OVER (PARTITION BY week_start
                           ORDER BY round_even(score, 4) DESC, parent_asin))::INT AS position,
       parent_asin, nb_ratings, score
FROM (SELECT date_trunc('week', epoch_ms(ts_ms))::DATE AS week_start, parent_asin,
             count(*) AS nb_ratings, count(*) * avg(rating) / 5 AS score
      FROM identified WHERE ts_ms IS NOT NULL GROUP BY ALL)
WHERE score IS NOT NULL QUALIFY position <= 10"""

LIVE_CACHE_ENTRIES = """
SELECT cache_key, write_id, payload, written_ms + 1000 * ttl_seconds AS expires_ms
FROM cache_writes
QUALIFY row_number() OVER (PARTITION BY cache_key ORDER BY written_ms DESC, write_id DESC) = 1
        AND expires_ms > max(written_ms) OVER ()"""

STREAMED_RESPONSES = f"""
WITH {POPULARITY}, {STORED_ENTRIES_CTE}
SELECT *, len(asins)::INT AS n_items
FROM (SELECT request_id, user_id, if(decoded.asins IS NULL, 'cold_start', 'als') AS source,
             coalesce(decoded.asins,
                      (SELECT list(parent_asin ORDER BY position)[:100] FROM popular),
                      [])[:greatest(coalesce(top_k, 10), 0)] AS asins
      FROM (SELECT DISTINCT * FROM rec_requests) LEFT JOIN decoded USING (user_id)
      WHERE endpoint = 'recommendations')"""

MONTHLY_MODEL_ERRORS = f"""
WITH {RATINGS_CTE}, {FACTOR_SCORES_CTE}
SELECT date_trunc('month', epoch_ms(ts_ms))::DATE AS month_start, count(*) AS n_ratings,
       count(score) AS n_scored, sqrt(avg((score - rating) ** 2)) AS rmse,
       avg(abs(score - rating)) AS mae
FROM ratings LEFT JOIN factor_scores USING (user_id, parent_asin) GROUP BY month_start"""
