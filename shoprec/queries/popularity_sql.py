"""DuckDB reference queries for `popularity`."""

from shoprec.queries.common_sql import POPULARITY

POPULARITY_TABLE = f"""
WITH {POPULARITY}
SELECT popularity.*, title, main_category FROM popularity LEFT JOIN products USING (parent_asin)"""

POPULAR_TOP100 = f"WITH {POPULARITY} SELECT * FROM popular WHERE position <= 100"

POPULAR_TITLES = f"""
WITH {POPULARITY}
SELECT position, parent_asin,
       (SELECT min(title) FROM products WHERE products.parent_asin = popular.parent_asin) AS title,
       nb_ratings, avg_rating, score
FROM popular WHERE position <= 5"""

POPULAR_BY_CATEGORY = f"""
WITH {POPULARITY}
SELECT main_category,
       (row_number() OVER (PARTITION BY main_category
                           ORDER BY round_even(score, 4) DESC, parent_asin))::INT AS position,
       parent_asin, score
FROM (SELECT DISTINCT coalesce(main_category, 'Unknown') AS main_category, parent_asin, score
      FROM popular LEFT JOIN products USING (parent_asin))
QUALIFY position <= 10"""
