"""DuckDB reference queries for `features`."""

from shoprec.queries.common_sql import IDENTIFIED_CTE, PRICE_EXPR, SPLIT_CTE

USER_INDEX = f"""
WITH {IDENTIFIED_CTE}
SELECT user_id, row_number() OVER (ORDER BY count(*) DESC, user_id) - 1 AS user_idx,
       count(*) AS n_ratings
FROM identified GROUP BY user_id"""

ITEM_INDEX = f"""
WITH {IDENTIFIED_CTE}
SELECT parent_asin, row_number() OVER (ORDER BY count(*) DESC, parent_asin) - 1 AS item_idx,
       count(*) AS n_ratings
FROM identified GROUP BY parent_asin"""

INDEXED_REVIEWS = f"""
SELECT user_id, parent_asin, rating, ts_ms, user_idx, item_idx
FROM reviews JOIN ({USER_INDEX}) USING (user_id) JOIN ({ITEM_INDEX}) USING (parent_asin)"""

MOST_ACTIVE_USERS = (
    f"SELECT user_idx, user_id, n_ratings FROM ({USER_INDEX}) WHERE user_idx < 200"
)

_SAVED_IDS_CTE = """
saved AS (
    SELECT 'user' AS kind, user_id AS id, user_idx AS idx FROM model_users
    UNION ALL SELECT 'item', parent_asin, item_idx FROM model_products)"""

EXTENDED_VOCABULARIES = f"""
WITH {IDENTIFIED_CTE}, {_SAVED_IDS_CTE},
seen AS (
    SELECT 'user' AS kind, user_id AS id, count(*) AS n FROM identified GROUP BY user_id
    UNION ALL SELECT 'item', parent_asin, count(*) FROM identified GROUP BY parent_asin)
SELECT kind, id,
       coalesce(saved.idx, coalesce(max(saved.idx) OVER (PARTITION BY kind), -1)
           + row_number() OVER (PARTITION BY kind, saved.idx IS NULL ORDER BY n DESC, id)) AS idx,
       saved.idx IS NULL AS is_new, coalesce(n, 0) AS n_ratings
FROM saved FULL JOIN seen USING (kind, id)"""

VOCABULARY_SIZES = f"""
WITH {_SAVED_IDS_CTE}
SELECT kind, count(id) AS n_ids, coalesce(max(idx), -1) AS max_idx, arg_min(id, idx) AS first_id,
       max_idx + 1 - n_ids AS n_gaps
FROM (VALUES ('user'), ('item')) AS kinds(kind) LEFT JOIN saved USING (kind) GROUP BY kind"""

USER_PROFILES = f"""
WITH {IDENTIFIED_CTE}
SELECT user_id, count(*) AS total_ratings, avg(rating) AS avg_rating,
       coalesce(stddev_samp(rating), 0) AS std_rating, max(ts_ms) AS last_activity
FROM identified GROUP BY user_id"""

ITEM_PROFILES = f"""
WITH {IDENTIFIED_CTE}
SELECT figures.*, coalesce(title, 'Unknown') AS title, coalesce({PRICE_EXPR}, 0) AS price,
       coalesce(main_category, 'Unknown') AS main_category,
       total_ratings * avg_rating / 5 AS popularity_score
FROM (SELECT parent_asin, count(*) AS total_ratings, avg(rating) AS avg_rating,
             coalesce(stddev_samp(rating), 0) AS std_rating
      FROM identified GROUP BY parent_asin) AS figures
LEFT JOIN products USING (parent_asin)"""

RESUMED_BUILD_AUDIT = f"""
WITH {SPLIT_CTE},
artifacts(artifact, present_at_stop, n_rows) AS (
    SELECT 'user_mapping', true, count(DISTINCT user_id) FROM identified
    UNION ALL SELECT 'item_mapping', true, count(DISTINCT parent_asin) FROM identified
    UNION ALL SELECT 'user_profiles', true, count(DISTINCT user_id) FROM identified
    UNION ALL SELECT 'item_profiles', false, count(*) FROM ({ITEM_PROFILES})
    UNION ALL SELECT 'train', false, count(*) FROM train
    UNION ALL SELECT 'test', false, count(*) FROM test
    UNION ALL SELECT 'all_indexed', false, count(*) FROM identified
    UNION ALL SELECT 'cold_start_popular', false, count(*) FROM ({ITEM_PROFILES}))
SELECT artifact, present_at_stop, true AS present_at_end, n_rows FROM artifacts"""

TIME_SPLIT = f"""
WITH {SPLIT_CTE}
SELECT *, 'train' AS split_name FROM train UNION ALL SELECT *, 'test' FROM test"""

SPLIT_SUMMARY = f"""
WITH {SPLIT_CTE}
SELECT cut_ms, strftime(epoch_ms(cut_ms), '%Y-%m-%d') AS cut_date, n_train, n_test,
       n_all - n_train - n_test AS n_left_out,
       100e0 * n_train / nullif(n_all, 0) AS train_pct,
       100e0 * n_test / nullif(n_all, 0) AS test_pct
FROM (SELECT cut_ms, (SELECT count(*) FROM train) AS n_train, (SELECT count(*) FROM test) AS n_test,
             (SELECT count(*) FROM reviews) AS n_all
      FROM cut)"""

WARM_TEST_ROWS = f"""
WITH {SPLIT_CTE}
SELECT * FROM test
WHERE user_id IN (SELECT user_id FROM train) AND parent_asin IN (SELECT parent_asin FROM train)"""
