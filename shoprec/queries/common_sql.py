"""DuckDB SQL fragments shared by the other `_sql` modules."""

PRICE_EXPR = r"""
CASE WHEN regexp_full_match(trim(price, ' '), '[0-9]+(\.[0-9]+)?') THEN price::DOUBLE END"""

IDENTIFIED_CTE = """
identified AS (SELECT * FROM reviews WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL)"""

RATINGS_CTE = f"""{IDENTIFIED_CTE},
ratings AS (
    SELECT user_id, parent_asin, rating, ts_ms FROM identified
    WHERE rating IS NOT NULL AND ts_ms IS NOT NULL)"""

SPLIT_CTE = f"""{RATINGS_CTE},
cut AS (
    SELECT min(ts_ms) AS cut_ms
    FROM (SELECT ts_ms, count(*) OVER (ORDER BY ts_ms) AS reached, count(*) OVER () AS total
          FROM reviews WHERE ts_ms IS NOT NULL)
    WHERE 5 * reached >= 4 * total),
train AS (SELECT * FROM ratings WHERE ts_ms < (SELECT cut_ms FROM cut)),
test AS (SELECT * FROM ratings WHERE ts_ms >= (SELECT cut_ms FROM cut))"""

POPULARITY = f"""{IDENTIFIED_CTE},
popularity AS (
    SELECT parent_asin, count(*) AS nb_ratings, avg(rating) AS avg_rating,
           count(*) * avg(rating) / 5 AS score
    FROM identified GROUP BY parent_asin),
popular AS (
    SELECT (row_number() OVER (ORDER BY round_even(score, 4) DESC, parent_asin))::INT AS position, *
    FROM popularity WHERE score IS NOT NULL)"""

STORED_ENTRIES_CTE = """
stored_entries AS (
    SELECT user_id, stored_position::INT AS stored_position, item_idx, parent_asin,
           round_even(item.rating::DOUBLE, 4) AS score
    FROM (SELECT user_idx, unnest(recommendations) AS item,
                 generate_subscripts(recommendations, 1) AS stored_position
          FROM stored_lists)
    JOIN model_users USING (user_idx)
    JOIN model_products ON item.item_idx = model_products.item_idx),
decoded AS (
    SELECT user_id, coalesce(asins, []) AS asins, coalesce(scores, []) AS scores
    FROM stored_lists JOIN model_users USING (user_idx)
    LEFT JOIN (SELECT user_id, list(parent_asin ORDER BY stored_position) AS asins,
                      list(score ORDER BY stored_position) AS scores
               FROM stored_entries GROUP BY user_id) USING (user_id))"""

# Both models' scores are computed with a user-item cross join, so use these on test tables only.
FACTOR_SCORES_CTE = """
factor_scores AS (
    SELECT user_id, parent_asin, item_idx,
           list_dot_product(u.factors::DOUBLE[], p.factors::DOUBLE[]) AS score
    FROM model_users u, model_products p WHERE u.factors IS NOT NULL AND p.factors IS NOT NULL)"""

NETWORK_SCORES_CTE = """
neurons AS (
    SELECT layer, generate_subscripts(bias, 1) AS j, unnest(bias)::DOUBLE AS bias,
           unnest(weights)::DOUBLE[] AS weights
    FROM model_layers),
inputs AS (
    SELECT user_idx, item_idx, u.x || p.x || [list_dot_product(u.x, p.x)] AS x
    FROM (SELECT user_idx, embedding::DOUBLE[] AS x FROM model_users) u,
         (SELECT item_idx, embedding::DOUBLE[] AS x FROM model_products) p),
hidden1 AS (
    SELECT user_idx, item_idx,
           list(greatest(bias + list_dot_product(weights, x), 0) ORDER BY j) AS x
    FROM inputs, neurons WHERE layer = 1 GROUP BY user_idx, item_idx),
hidden2 AS (
    SELECT user_idx, item_idx,
           list(greatest(bias + list_dot_product(weights, x), 0) ORDER BY j) AS x
    FROM hidden1, neurons WHERE layer = 2 GROUP BY user_idx, item_idx),
network_scores AS (
    SELECT user_id, parent_asin, item_idx, bias + list_dot_product(weights, x) AS score
    FROM hidden2 JOIN model_users USING (user_idx) JOIN model_products USING (item_idx), neurons
    WHERE layer = 3)"""

CACHE_CTE = """
writes AS (
    SELECT *, written_ms + 1000 * ttl_seconds AS expires_ms,
           CASE WHEN json_type(try_cast(payload AS JSON)) = 'ARRAY'
                THEN from_json(payload, '[{"asin": "VARCHAR", "score": "DOUBLE"}]') END AS entries
    FROM cache_writes),
last_writes AS (
    SELECT *, count(*) OVER (PARTITION BY cache_key) AS n_writes,
           expires_ms > (SELECT max(written_ms) FROM cache_writes) AS is_live
    FROM writes
    QUALIFY row_number() OVER (PARTITION BY cache_key
                               ORDER BY written_ms DESC, write_id DESC) = 1)"""

PARSED_LINES_CTE = r"""
json_lines AS (
    SELECT *, CASE WHEN json_type(try_cast(line AS JSON)) = 'OBJECT' THEN line::JSON END AS doc
    FROM review_lines),
fields AS (
    SELECT line_id, file_name, line, doc,
        CASE WHEN json_type(doc, 'user_id') = 'VARCHAR' THEN doc->>'user_id' END AS user_id,
        CASE WHEN json_type(doc, 'parent_asin') = 'VARCHAR'
             THEN doc->>'parent_asin' END AS parent_asin,
        CASE WHEN json_type(doc, 'rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN (doc->>'rating')::DOUBLE END AS rating,
        CASE WHEN json_type(doc, 'timestamp') IN ('BIGINT', 'UBIGINT')
             THEN try_cast(doc->>'timestamp' AS BIGINT) END AS ts_ms,
        CASE WHEN json_type(doc, 'asin') = 'VARCHAR' THEN doc->>'asin' END AS asin,
        CASE WHEN json_type(doc, 'title') = 'VARCHAR' THEN doc->>'title' END AS title,
        CASE WHEN json_type(doc, 'text') = 'VARCHAR' THEN doc->>'text' END AS text,
        CASE WHEN json_type(doc, 'images') = 'ARRAY'
             THEN json_array_length(doc, 'images')::INT END AS n_images,
        CASE WHEN json_type(doc, 'helpful_vote') IN ('BIGINT', 'UBIGINT')
             THEN try_cast(doc->>'helpful_vote' AS BIGINT) END AS helpful_vote,
        CASE WHEN json_type(doc, 'verified_purchase') = 'BOOLEAN'
             THEN (doc->>'verified_purchase')::BOOLEAN END AS verified_purchase
    FROM json_lines),
parsed AS (
    SELECT *, CASE WHEN regexp_full_match(line, '\s*') THEN 'blank'
                   WHEN doc IS NULL THEN 'not_object'
                   WHEN user_id IS NULL THEN 'bad_user'
                   WHEN parent_asin IS NULL THEN 'bad_product'
                   WHEN rating IS NULL THEN 'bad_rating'
                   WHEN ts_ms IS NULL THEN 'bad_time' END AS reason
    FROM fields),
delivered AS (SELECT * FROM parsed WHERE reason IS NULL)"""
