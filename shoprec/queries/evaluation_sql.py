"""DuckDB reference queries for `evaluation`."""

from shoprec.queries.common_sql import (
    FACTOR_SCORES_CTE,
    NETWORK_SCORES_CTE,
    RATINGS_CTE,
    SPLIT_CTE,
    STORED_ENTRIES_CTE,
)

_LIKED_CTE = f"""{SPLIT_CTE},
liked AS (
    SELECT user_id, list(parent_asin ORDER BY parent_asin) AS relevant_items,
           count(*) AS n_relevant, count(DISTINCT parent_asin) AS n_distinct
    FROM test WHERE rating >= 4 GROUP BY user_id)"""

RELEVANT_ITEMS = f"WITH {_LIKED_CTE} SELECT * FROM liked"

BASELINE_RATING_METRICS = f"""
WITH {SPLIT_CTE},
predicted AS (
    SELECT rating, item_mean, (SELECT avg(rating) FROM train) AS global_mean,
           item_mean IS NOT NULL AND user_id IN (SELECT user_id FROM train) AS is_warm
    FROM test
    LEFT JOIN (SELECT parent_asin, avg(rating) AS item_mean FROM train GROUP BY parent_asin)
    USING (parent_asin)),
cases(predictor, scope) AS (
    VALUES ('global_mean', 'all'), ('global_mean', 'warm'),
           ('item_mean', 'all'), ('item_mean', 'warm'))
SELECT predictor, scope, count(rating) AS n_scored,
       (SELECT count(*) FROM test) - count(rating) AS n_dropped,
       sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM (SELECT *, rating - coalesce(if(predictor = 'item_mean', item_mean, NULL), global_mean) AS miss
      FROM cases LEFT JOIN predicted ON scope = 'all' OR is_warm)
GROUP BY predictor, scope"""

POPULARITY_RANKING_METRICS = f"""
WITH {_LIKED_CTE},
shown AS (
    SELECT parent_asin FROM train GROUP BY parent_asin
    ORDER BY sum(rating) DESC, parent_asin LIMIT 10),
users AS (
    SELECT if(user_id IN (SELECT user_id FROM train), 'returning', 'new') AS kind, n_relevant,
           (SELECT count(*) FROM shown WHERE list_contains(relevant_items, parent_asin)) AS hits
    FROM liked)
SELECT audience, count(hits) AS n_users, avg(hits / 10) AS precision_at_10,
       avg(hits / n_relevant) AS recall_at_10
FROM (VALUES ('returning'), ('new'), ('all')) AS audiences(audience)
LEFT JOIN users ON audience IN (kind, 'all')
GROUP BY audience"""

POPULARITY_BACKTEST = f"""
WITH {RATINGS_CTE},
dated AS (SELECT *, year(epoch_ms(ts_ms))::INT AS year FROM ratings),
standings AS (
    SELECT test_year, parent_asin, sum(rating) AS stars, count(*) AS n
    FROM (SELECT DISTINCT year AS test_year FROM dated) JOIN dated ON year < test_year
    GROUP BY ALL),
shown AS (
    SELECT test_year, sum(n)::BIGINT AS n_train,
           list(parent_asin ORDER BY stars DESC, parent_asin)[:10] AS asins
    FROM standings GROUP BY test_year),
users AS (
    SELECT test_year, n_train, asins, count(*) AS n_relevant,
           count(DISTINCT parent_asin) FILTER (list_contains(asins, parent_asin)) AS hits
    FROM shown JOIN dated ON year = test_year
    WHERE rating >= 4 GROUP BY test_year, n_train, asins, user_id)
SELECT test_year, n_train, asins, count(*) AS n_users, avg(hits / 10) AS precision_at_10,
       avg(hits / n_relevant) AS recall_at_10
FROM users GROUP BY ALL"""

STORED_LIST_HITS = f"""
WITH {_LIKED_CTE}, {STORED_ENTRIES_CTE}
SELECT *, hits / 10 AS precision_at_10, hits / n_relevant AS recall_at_10
FROM (SELECT user_id, n_relevant,
             (SELECT count(DISTINCT parent_asin)::INT FROM stored_entries e
              WHERE e.user_id = liked.user_id AND stored_position <= 10
                    AND list_contains(relevant_items, parent_asin)) AS hits
      FROM liked SEMI JOIN decoded USING (user_id))"""

STORED_LIST_RANKING_METRICS = f"""
WITH {_LIKED_CTE}, {STORED_ENTRIES_CTE},
lengths(k) AS (VALUES (5), (10), (20)),
users AS (
    SELECT k, n_relevant, n_distinct,
           (SELECT count(DISTINCT parent_asin) FROM stored_entries e
            WHERE e.user_id = owners.user_id AND stored_position <= k
                  AND list_contains(relevant_items, parent_asin)) AS hits
    FROM (FROM liked SEMI JOIN decoded USING (user_id)) AS owners, lengths)
SELECT k, count(hits) AS n_users, avg(hits / k) AS precision_at_k,
       avg(hits / n_relevant) AS recall_at_k, avg(hits / n_distinct) AS distinct_recall_at_k
FROM lengths LEFT JOIN users USING (k) GROUP BY k"""

DEPLOYED_MODEL_RATING_METRICS = f"""
WITH {SPLIT_CTE}, {FACTOR_SCORES_CTE}, {NETWORK_SCORES_CTE},
misses AS (
    SELECT unnest(['als', 'neural', 'neural_shared']) AS model,
           unnest([f.score, n.score, if(f.score IS NULL, NULL, n.score)]) - rating AS miss
    FROM test
    LEFT JOIN factor_scores f USING (user_id, parent_asin)
    LEFT JOIN network_scores n USING (user_id, parent_asin))
SELECT model, count(miss) AS n_scored, (SELECT count(*) FROM test) - count(miss) AS n_dropped,
       sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM (VALUES ('als'), ('neural'), ('neural_shared')) AS models(model)
LEFT JOIN misses USING (model) GROUP BY model"""

ERRORS_BY_USER_ACTIVITY = f"""
WITH {SPLIT_CTE}, {FACTOR_SCORES_CTE}
SELECT CASE WHEN n_train IS NULL THEN 'new' WHEN n_train < 3 THEN 'cold' ELSE 'warm' END AS segment,
       count(DISTINCT user_id) AS n_users, count(*) AS n_test, count(score) AS n_scored,
       sqrt(avg((score - rating) ** 2)) AS rmse, avg(abs(score - rating)) AS mae
FROM test
LEFT JOIN (SELECT user_id, count(*) AS n_train FROM train GROUP BY user_id) USING (user_id)
LEFT JOIN factor_scores USING (user_id, parent_asin)
GROUP BY segment"""
