"""DuckDB reference queries for `scoring`, which score every user-item pair by brute force."""

from shoprec.queries.common_sql import (
    FACTOR_SCORES_CTE,
    NETWORK_SCORES_CTE,
    POPULARITY,
    STORED_ENTRIES_CTE,
)

_RANKED_SELECT = """
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_idx))::INT AS position,
       parent_asin, score"""

FACTOR_PAIR_SCORES = f"""
WITH {FACTOR_SCORES_CTE}
SELECT user_id, parent_asin, score
FROM factor_scores SEMI JOIN reviews USING (user_id, parent_asin)"""

FACTOR_TOP100 = f"WITH {FACTOR_SCORES_CTE} {_RANKED_SELECT} FROM factor_scores QUALIFY position <= 100"

FACTOR_UNSEEN_TOP10 = f"""
WITH {FACTOR_SCORES_CTE} {_RANKED_SELECT}
FROM factor_scores ANTI JOIN reviews USING (user_id, parent_asin) QUALIFY position <= 10"""

NETWORK_PAIR_SCORES = f"""
WITH {NETWORK_SCORES_CTE}
SELECT user_id, parent_asin, score
FROM network_scores SEMI JOIN reviews USING (user_id, parent_asin)"""

NETWORK_TOP10 = f"WITH {NETWORK_SCORES_CTE} {_RANKED_SELECT} FROM network_scores QUALIFY position <= 10"

NETWORK_TOP10_OF_POPULAR = f"""
WITH {POPULARITY}, {NETWORK_SCORES_CTE},
candidates AS (
    SELECT parent_asin FROM popular SEMI JOIN model_products USING (parent_asin)
    ORDER BY position LIMIT 100)
{_RANKED_SELECT} FROM network_scores JOIN candidates USING (parent_asin) QUALIFY position <= 10"""

NETWORK_TOP10_OF_STORED = f"""
WITH {STORED_ENTRIES_CTE}, {NETWORK_SCORES_CTE}
{_RANKED_SELECT}, stored_position
FROM network_scores
JOIN (SELECT user_id, item_idx, stored_position FROM stored_entries) USING (user_id, item_idx)
QUALIFY position <= 10"""

MODEL_CHECKSUMS = """
WITH vectors(component, idx, id, vector) AS (
    SELECT 'user_factors', user_idx, user_id, factors FROM model_users
    UNION ALL SELECT 'item_factors', item_idx, parent_asin, factors FROM model_products
    UNION ALL SELECT 'user_embedding', user_idx, user_id, embedding FROM model_users
    UNION ALL SELECT 'item_embedding', item_idx, parent_asin, embedding FROM model_products
    UNION ALL SELECT 'weights', layer, NULL, flatten(weights) FROM model_layers
    UNION ALL SELECT 'bias', layer, NULL, bias FROM model_layers)
SELECT component, idx, id, len(vector)::INT AS n_values,
       list_sum(list_transform(vector::DOUBLE[], lambda x, i: x * x * i)) AS checksum
FROM vectors WHERE vector IS NOT NULL"""
