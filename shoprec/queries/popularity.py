"""Popularity-based recommendations for cold-start users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprec.operators import popularity, profiles
from shoprec.plans import features
from shoprec.sources.inputs import read_input, read_inputs
from shoprec.sources.warehouse import Warehouse


def popularity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each reviewed product's popularity score with its title and category."""
    reviews, products = read_inputs(spark, data_dir, "reviews", "products")
    table = popularity.build_popularity_table(
        profiles.item_summaries(reviews), products
    )
    return Warehouse.scratch(spark).write(features.POPULARITY, table)


def popular_top100(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 100 most popular products."""
    scores = popularity.compute_product_scores(read_input(spark, data_dir, "reviews"))
    return popularity.rank_popular_products(scores, 100).select(
        "position", *scores.columns
    )


def popular_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most popular products, each once with its lexicographically first title."""
    reviews, products = read_inputs(spark, data_dir, "reviews", "products")
    titles = products.groupBy("parent_asin").agg(F.min("title").alias("title"))
    top_products = popularity.rank_popular_products(
        popularity.compute_product_scores(reviews), 5
    )
    with_titles = top_products.join(titles, "parent_asin", "left")
    return with_titles.select(
        "position", "parent_asin", "title", "nb_ratings", "avg_rating", "score"
    )


def popular_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most popular products in each catalog category."""
    reviews, products = read_inputs(spark, data_dir, "reviews", "products")
    top_products = popularity.rank_popular_by_category(
        popularity.compute_product_scores(reviews), products, 10
    )
    return top_products.select("main_category", "position", "parent_asin", "score")
