"""Shared helpers for corpus operators: table loading, tokenization, folds, and joining results back to documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
)

from vigilake.session import overriding
from vigilake.sources.scratch import materialize, measured

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Join key from results to source rows: the document id plus a text hash, which distinguishes rows sharing an id.
ROW_KEY = ("doc", "variant")
ROW_KEY_DDL = "doc bigint, variant int"

# Use a broadcast join for up to this many keys, and a shuffle join beyond that.
MAX_BROADCAST_KEYS = 1_000_000

# By default, a query's shuffle files stay on disk until the next garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_NULL_ID_SENTINEL = 2**63 - 1


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `labels` or `benchmark` table from a data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def coerce_text(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit("")).alias(name)


def tokenize(text: Column) -> Column:
    """Split text into tokens on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. Null ids match no fold."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold,
        lit(False),
    )


def row_key_columns() -> tuple[Column, Column]:
    """Return the `ROW_KEY` columns. Null ids map to a single sentinel value that sorts last."""
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID_SENTINEL))
    return doc_id.alias("doc"), F.hash(coerce_text()).alias("variant")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, the `ROW_KEY` columns and a non-null `text`."""
    return docs.select("doc_id", *row_key_columns(), coerce_text())


def settled(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared directory and delete its shuffle files to free disk space for the next step."""
    with overriding(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join `docs` against `rejected` on `ROW_KEY`, preserving all columns of `docs`."""
    keys, num_keys = measured(rejected.select(*ROW_KEY), count("*"))
    keyed_docs = docs.select(struct("*").alias("row"), *row_key_columns())
    rejected_keys = broadcast(keys) if num_keys <= MAX_BROADCAST_KEYS else keys
    return keyed_docs.join(rejected_keys, list(ROW_KEY), "left_anti").select("row.*")
