"""Token counts of whole documents without their token ids.

Each distinct pre-token is counted once and kept in a table of fixed size; a
document's count is the sum over its pre-tokens of what the table says. The
join with the table happens inside the task that reads the text, because a
table for the whole corpus would shuffle nearly a row per word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from staffline.llm.bytepieces import default_tokenizer, piece_table, strings
from staffline.llm.textwords import map_texts

TOKEN_LIMIT = 1024


def token_counts(docs: DataFrame, tokenizer: str | None = None, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Count the tokens of each document with a tokenizer file.

    Returns one row per row of ``docs``: doc_id, n_bytes (UTF-8), n_tokens and
    over_limit. A null text counts as empty, with 0 tokens.
    """
    path = tokenizer or default_tokenizer()
    counted = map_texts(docs.select("doc_id", "text"), "text", [StructField("n_tokens", LongType())],
                        lambda texts: [piece_table(path).count(strings(texts))])
    return counted.select(
        "row.doc_id",
        F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document."""
    return token_counts(spark.read.parquet(f"{data_dir}/documents.parquet"))
