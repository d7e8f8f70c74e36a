"""Queries that run the corpus operators on full tables. Each takes (spark, data_dir)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprec.llm import (
    decontamination,
    language,
    ngram_scoring,
    pieces,
    simhash,
    top_k,
    toxicity,
    warc,
)
from shoprec.llm.tables import in_fold, read_table
from shoprec.scaling.scratch import new_scratch_path

TOXICITY_THRESHOLD = 0.3
QUERY_SAMPLE_INTERVAL = 100


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC files, storing duplicate payloads as revisit records."""
    index = warc.write_archives(
        read_table(spark, data_dir, "pages"), new_scratch_path(spark, "warc")
    )
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
    )
    return warc.read_records(index).select(*columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the count and location of leaked passages."""
    documents, benchmark = (
        read_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return decontamination.find_leaks(documents, benchmark).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").alias("n_passages"),
        "leaks",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 80% of the corpus."""
    scores = ngram_scoring.score_texts(
        read_table(spark, data_dir, "documents"), ~in_fold(1, 5)
    )
    metric_columns = "n_tokens", "n_known", "train_tokens", "base_score", "score"
    return scores.select(
        "doc_id", (~F.col("is_training")).alias("held_out"), *metric_columns
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 25% of the labels from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scored = toxicity.score_toxicity(
        documents, toxicity.fit_toxicity_model(documents, labels)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to its text."""
    encoded = pieces.encode_texts(
        read_table(spark, data_dir, "documents"), pieces.load_model()
    )
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trip")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = language.fit_language_model(documents.filter(~held_out))
    predictions = language.identify_languages(documents, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other vectors by quantized inner product for every 100th embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    vectors = vectors.withColumn("embedding", top_k.quantize("embedding"))
    return top_k.top_inner_products(
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors
    )
