"""DuckDB reference queries for `profiling`."""

DATASET_STATS = """
SELECT count(*) AS n_total,
       (SELECT count(*) FROM (SELECT DISTINCT user_id FROM reviews)) AS n_users,
       (SELECT count(*) FROM (SELECT DISTINCT parent_asin FROM reviews)) AS n_items,
       100e0 * count(*) / nullif(count(DISTINCT [user_id]) * count(DISTINCT [parent_asin]), 0)
           AS density_pct
FROM reviews"""

RATING_HISTOGRAM = "SELECT rating, count(*) AS n_reviews FROM reviews GROUP BY rating"

USER_ACTIVITY = """
SELECT user_id, count(*) AS nb_ratings, count(*) < 3 AS is_cold FROM reviews GROUP BY user_id"""

COLD_USER_SHARE = f"""
SELECT count(*) AS n_users, count(*) FILTER (is_cold) AS cold_users,
       100e0 * cold_users / nullif(n_users, 0) AS cold_pct
FROM ({USER_ACTIVITY})"""

QUALITY_REPORT = """
WITH counts AS (
    SELECT count(*) FILTER (user_id IS NULL) AS null_user,
           count(*) FILTER (parent_asin IS NULL) AS null_product,
           count(*) FILTER (rating IS NULL) AS null_rating,
           count(*) FILTER (ts_ms IS NULL) AS null_time,
           count(*) FILTER (rating < 1 OR rating > 5) AS rating_range,
           count(parent_asin) FILTER (parent_asin NOT IN (SELECT parent_asin FROM products))
               AS not_in_catalog,
           count(pair) - count(DISTINCT pair) AS repeated_pair,
           count(*) - count(DISTINCT (user_id, parent_asin, rating, ts_ms)) AS repeated_rating
    FROM (SELECT *, CASE WHEN user_id || parent_asin IS NOT NULL
                         THEN [user_id, parent_asin] END AS pair
          FROM reviews))
SELECT check_name, n_rows, 100e0 * n_rows / nullif((SELECT count(*) FROM reviews), 0) AS pct
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE n_rows)"""

CATALOG_KEY_PROBLEMS = """
SELECT parent_asin, 'repeated' AS problem, count(*) AS n_catalog_rows,
       count(DISTINCT (title, price, main_category)) AS n_versions,
       (SELECT count(*) FROM reviews WHERE reviews.parent_asin = products.parent_asin) AS n_reviews
FROM products GROUP BY parent_asin HAVING count(*) > 1
UNION ALL
SELECT parent_asin, 'missing', 0, 0, count(*)
FROM reviews ANTI JOIN products USING (parent_asin)
WHERE parent_asin IS NOT NULL GROUP BY parent_asin"""
