"""Read corpus tables from a data directory and resolve tokenizer file paths."""

import os

from pyspark.sql import DataFrame, SparkSession

from meterloom.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "embeddings": "vec_id bigint, embedding array<double>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS``, widening narrower numeric types in the files."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.

    Only the process that submits the job reads the file. Executors receive its contents.
    """
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)
