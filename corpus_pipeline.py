"""Build training shards from raw documents: identify languages, deduplicate, decontaminate, mix and shuffle.

Each stage consumes the full output of the previous one. All but the last preserve their input columns, including
any extra ones. Every stage processes texts of any length without truncation and returns an empty DataFrame for
empty input.

    spark-submit corpus_pipeline.py DATA_DIR SHARD_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from vigilake.llm import decontamination, queries, sharding, simhash
from vigilake.llm.corpus import SHUFFLE_CLEANUP_CONF, read_corpus_table
from vigilake.session import build_session, overriding
from vigilake.sources.scratch import materialize, scratch_scope, get_shared_folder


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or have a probability below 0.5 for every corpus language.

    The `lang` column is used only for training, so documents with a null label are classified like any other.
    """
    return queries.fit_standard_classifier(docs).keep_identified(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest ID. Texts without words form a single group."""
    return simhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item from `sf_dir`. Null or empty texts and duplicate rows are kept."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(docs, benchmark.select("item_id", "text"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, with up to three copies each. Null counts as its own source."""
    return queries.plan_standard_mix(docs).apply(docs)


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates, a unique (`shard`, `slot`) pair, overwriting those columns if present."""
    return sharding.assign_shards(docs, queries.SHARDS)


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is materialized as Parquet in the shared checkpoint directory. It is deleted, along with the
    stage's scratch tables, once the next output is complete, so at most two copies of the corpus are stored there.
    """
    docs = read_corpus_table(spark, sf_dir)
    previous_checkpoint = None
    for name, stage in STAGES:
        checkpoint = get_shared_folder(spark).new_child(name)
        checkpoint.remove_at_exit()
        with scratch_scope(), overriding(spark, SHUFFLE_CLEANUP_CONF):
            docs = materialize(stage(spark, docs, sf_dir), checkpoint.path)
        if previous_checkpoint:
            previous_checkpoint.remove()
        previous_checkpoint = checkpoint
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a table of documents into shuffled training shards."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("shard_dir", help="new folder for the shards")
    args = parser.parse_args()
    sharding.write_shards(run(build_session(), args.data_dir), args.shard_dir)


if __name__ == "__main__":
    main()
