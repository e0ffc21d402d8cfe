"""Predefined queries, each applying one operator with its production settings to the documents in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from vigilake.llm import (
    decontamination,
    identifiers,
    language_id,
    language_model,
    licenses,
    mixing,
    quality,
    sanitisation,
    sharding,
    simhash,
    substrings,
)
from vigilake.llm.corpus import in_fold, read_corpus_table, coerce_text

# (holdout fold index, number of folds)
SCORING_HOLDOUT = (0, 10)
LANGUAGE_HOLDOUT = (2, 4)

SHARDS = 40
SOURCE_WEIGHTS = (5, 2, 1)
MAX_PASSES = 3


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a recurrent model trained on 90% of the corpus."""
    return language_model.score_documents(
        read_corpus_table(spark, data_dir), held_out=in_fold(*SCORING_HOLDOUT)
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and return each document's removed word count and a checksum of the remaining text."""
    deduplicated = substrings.remove_repeated_passages(
        read_corpus_table(spark, data_dir)
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained on 75% of the corpus."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = in_fold(*LANGUAGE_HOLDOUT)
    predictions = fit_standard_classifier(docs).identify(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, with the matching passages."""
    return licenses.scan_licenses(read_corpus_table(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and list the matching items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.find_leaks(
        read_corpus_table(spark, data_dir), benchmark.select("item_id", "text")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the quality filters, with cutoffs calibrated per language on the labels."""
    evaluated = quality.evaluate_quality(
        read_corpus_table(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rules"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position across 40 shards balanced by row count, with its record size and checksum."""
    content = coerce_text().cast("binary")
    header_bytes = 16
    return sharding.assign_shards(
        read_corpus_table(spark, data_dir).select("doc_id", "text"), SHARDS
    ).select(
        "doc_id",
        (octet_length(content).cast("bigint") + header_bytes).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a data mix of the same size as the corpus."""
    return plan_standard_mix(read_corpus_table(spark, data_dir)).allocation()


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of identifiers and disclosive terms in each document, formatted as `kind:start:end`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return sanitisation.sanitise(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in identifiers.IDENTIFIER_KINDS
        ),
        sha2(format_spans(filter_spans(*identifiers.IDENTIFIER_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def fit_standard_classifier(docs: DataFrame) -> language_id.LanguageClassifier:
    """Fit the language classifier, holding out 25% of the documents for evaluation."""
    return language_id.fit_classifier(docs.filter(~in_fold(*LANGUAGE_HOLDOUT)))


def plan_standard_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix with source weights 5, 2 and 1 assigned round-robin and at most three passes over each source."""
    corpus_stats = mixing.Census.of(docs)
    return mixing.plan_mix(
        corpus_stats,
        corpus_stats.rotating_weights(SOURCE_WEIGHTS),
        most_passes=MAX_PASSES,
    )
