"""Corpus table schemas and loading, plus deterministic folds for train/holdout splits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoprec.scaling.skew import repartition_for_parallelism
from shoprec.sources.inputs import get_input_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<double>",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, cast its declared columns, and repartition a single small file across cores."""
    raw_df = spark.read.parquet(get_input_path(data_dir, name))
    schema = StructType.fromDDL(SCHEMAS[name])
    present_fields = (field for field in schema if field.name in raw_df.columns)
    df = raw_df.withColumns(
        {f.name: F.col(f.name).cast(f.dataType) for f in present_fields}
    )
    return (
        repartition_for_parallelism(df, schema.names[0])
        if len(df.inputFiles()) == 1
        else df
    )


def in_fold(fold: int, n_folds: int, id_column: str = "doc_id") -> Column:
    """Return whether a row is in `fold`. Uses CRC-32 of the id string so any tool can reproduce it."""
    checksum = F.crc32(F.col(id_column).cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)
