"""DuckDB reference queries for `ingest`."""

from shoprec.queries.common_sql import IDENTIFIED_CTE, PARSED_LINES_CTE, PRICE_EXPR

LOAD_SUMMARY = f"""
WITH {PARSED_LINES_CTE},
loaded AS (SELECT * FROM parsed WHERE doc IS NOT NULL),
counts AS (
    SELECT coalesce(sum(n), 0)::BIGINT AS n_reviews,
           (SELECT count(*) FROM parsed WHERE reason = 'not_object') AS n_rejected,
           (SELECT count(*) FROM products) AS n_catalog_rows,
           count(*) AS n_users,
           (SELECT count(*) FROM (SELECT DISTINCT parent_asin FROM loaded)) AS n_items,
           count(*) FILTER (n < 3) AS cold_users
    FROM (SELECT count(*) AS n FROM loaded GROUP BY user_id))
SELECT * EXCLUDE (cold_users), 100e0 * n_reviews / nullif(n_users * n_items, 0) AS density_pct,
       cold_users, 100e0 * cold_users / nullif(n_users, 0) AS cold_pct
FROM counts"""

PARSED_REVIEWS = f"""
WITH {PARSED_LINES_CTE}
SELECT * EXCLUDE (file_name, line, doc, reason) FROM parsed WHERE doc IS NOT NULL"""

REJECTED_LINES = f"""
WITH {PARSED_LINES_CTE}
SELECT line_id, file_name, reason, line FROM parsed WHERE reason IS NOT NULL"""

INFERRED_FIELDS = f"""
WITH {PARSED_LINES_CTE},
found AS (
    SELECT field.key AS field_name,
           CASE WHEN field.type IN ('BIGINT', 'UBIGINT')
                     AND try_cast(field.value AS BIGINT) IS NOT NULL THEN 'long'
                WHEN field.type IN ('UBIGINT', 'DOUBLE') THEN 'double'
                WHEN field.type = 'VARCHAR' THEN 'string'
                WHEN field.type = 'OBJECT' THEN 'struct'
                ELSE nullif(lower(field.type), 'null') END AS kind
    FROM parsed, json_each(doc) AS field)
SELECT field_name,
       CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
            WHEN bool_and(kind IN ('long', 'double')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(*) AS n_present, count(*) - count(kind) AS n_null
FROM found GROUP BY field_name"""

PRICED_CATALOG = f"""
SELECT parent_asin, title, main_category, price AS price_text, {PRICE_EXPR} AS price FROM products"""

MERGED_REVIEWS = f"""
WITH {PARSED_LINES_CTE},
latest AS (
    SELECT user_id, parent_asin, ts_ms, arg_max(rating, line_id) AS rating
    FROM delivered GROUP BY ALL)
SELECT user_id, parent_asin, ts_ms, rating, 'kept' AS action
FROM reviews ANTI JOIN latest USING (user_id, parent_asin, ts_ms)
UNION ALL
SELECT *, 'updated' FROM latest SEMI JOIN reviews USING (user_id, parent_asin, ts_ms)
UNION ALL
SELECT *, 'inserted' FROM latest ANTI JOIN reviews USING (user_id, parent_asin, ts_ms)"""

PROFILES_DURING_REPLACEMENT = f"""
WITH {IDENTIFIED_CTE}, {PARSED_LINES_CTE}
SELECT moment, user_id, count(*) AS total_ratings, avg(rating) AS avg_rating,
       coalesce(stddev_samp(rating), 0) AS std_rating, max(ts_ms) AS last_activity
FROM (SELECT unnest(['after_failure', 'during_retry', 'after_retry']) AS moment,
             user_id, rating, ts_ms FROM identified
      UNION ALL SELECT 'after_retry', user_id, rating, ts_ms FROM delivered)
GROUP BY moment, user_id"""

REFRESHED_PROFILES = f"""
WITH {IDENTIFIED_CTE}, {PARSED_LINES_CTE}
SELECT parent_asin, count(*) AS total_ratings, count(*) FILTER (is_added) AS n_added,
       avg(rating) AS avg_rating, coalesce(stddev_samp(rating), 0) AS std_rating,
       count(*) * avg(rating) / 5 AS popularity_score
FROM (SELECT parent_asin, rating, false AS is_added FROM identified
      UNION ALL SELECT parent_asin, rating, true FROM delivered)
GROUP BY parent_asin"""
