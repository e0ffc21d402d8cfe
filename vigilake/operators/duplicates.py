"""Detect duplicate files and exact or near-duplicate records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    lit,
    min_by,
    struct,
    xxhash64,
    zeroifnull,
)

from vigilake.functions.numbers import row_fingerprint
from vigilake.operators.components import cluster_by_shared_keys
from vigilake.operators.sieve import KeyPrefilter
from vigilake.operators.skew import Series, group_by_hash_first, lookup, total
from vigilake.schema import FIELDS, SUBJECT_KEY
from vigilake.sources.scratch import materialize, measured

# Fields that may differ in a re-entered report, in the order used to sort a subject's records.
REPORT_DETAILS = ("onset_date", "report_date", "adverse_event", "severity")


def find_exact_duplicates(processed: DataFrame) -> DataFrame:
    """Return records stored more than once, with counts of their copies and ingestion runs."""
    # Count hashes first so that unique records, the majority, avoid two full-width shuffles.
    hashed = processed.withColumn("hash", xxhash64(*FIELDS))
    duplicate_hashes, hash_count = measured(
        hashed.groupBy("hash").count().filter(col("count") > 1), count("*")
    )
    return (
        KeyPrefilter(duplicate_hashes, ["hash"], hash_count)
        .sift(hashed)
        .groupBy(*FIELDS)
        .agg(
            count("*").alias("copies"),
            count_distinct("ingestion_timestamp").alias("runs"),
            F.min("ingestion_timestamp").alias("first_ingested"),
            F.max("ingestion_timestamp").alias("last_ingested"),
        )
        .filter(col("copies") > 1)
    )


def find_new_records(
    batch: DataFrame, stored: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return deduplicated batch records absent from `stored`, with `extra_aggs` computed over each record's copies."""
    combined = batch.unionByName(
        stored.select(*FIELDS, lit(True).alias("stored")), allowMissingColumns=True
    )
    # Most records are unique, so map-side aggregation would hold a task's entire input. Rebalancing by hash first
    # gives evenly sized partitions and can split even a single record's duplicates across tasks.
    rebalanced = combined.withColumn("_lot", F.hash(*FIELDS)).hint("rebalance", "_lot")
    return (
        rebalanced.groupBy(*FIELDS)
        .agg(count("stored").alias("stored_copies"), *extra_aggs)
        .filter(col("stored_copies") == 0)
        .drop("stored_copies")
    )


def find_duplicate_files(records: DataFrame) -> DataFrame:
    """Find files with the same records and per-record counts as an earlier file, ignoring row order.

    Files are compared by the sum of their record fingerprints. Sums support partial aggregation, so
    no file has to be collected or sorted.
    """
    fingerprint_sums = (
        F.sum(col("record")[half].cast("decimal(28, 0)")) for half in ("high", "low")
    )
    files = materialize(
        records.select(
            "file_id", "landed_at", row_fingerprint(*map(col, FIELDS)).alias("record")
        )
        .groupBy("file_id")
        .agg(
            F.min("landed_at").alias("landed_at"),
            count("*").alias("record_count"),
            array(*fingerprint_sums).alias("fingerprint"),
        )
    )
    content_key = ["record_count", "fingerprint"]
    originals = files.groupBy(*content_key).agg(
        min_by("file_id", struct("landed_at", "file_id")).alias("original_file_id")
    )
    return (
        lookup(files, originals, content_key, "inner")
        .filter(col("file_id") != col("original_file_id"))
        .select("file_id", "original_file_id", "record_count")
    )


def cluster_reports(processed: DataFrame) -> DataFrame:
    """Cluster each subject's near-duplicate records into suspected cases.

    A cluster is a connected component in which linked records differ in one `REPORT_DETAILS` field.
    Clusters are numbered within each subject, ordered by their smallest record.
    """
    match_keys = array(
        *(row_fingerprint(*all_fields_except(name)) for name in REPORT_DETAILS)
    )
    members = materialize(
        cluster_by_shared_keys(
            _find_near_duplicate_candidates(processed), match_keys
        ).filter("linked")
    )
    clusters = group_by_hash_first(members, *SUBJECT_KEY, "cluster").agg(
        F.min(struct(*REPORT_DETAILS)).alias("smallest"),
        count("*").alias("cluster_size"),
    )
    numbered_clusters = (
        Series.of(clusters, SUBJECT_KEY, ["smallest"])
        .before(earlier=total(lit(1)))
        .rows.select(
            "cluster",
            (zeroifnull("earlier") + 1).cast("int").alias("cluster_no"),
            "cluster_size",
        )
    )
    return lookup(members, numbered_clusters, ["cluster"], "inner").select(
        *FIELDS, "cluster_no", "cluster_size"
    )


def all_fields_except(excluded_field: str) -> list[Column]:
    """Return match key columns that ignore one field: its name as a literal, followed by the other fields."""
    return [
        lit(excluded_field),
        *(col(name) for name in FIELDS if name != excluded_field),
    ]


def _find_near_duplicate_candidates(processed: DataFrame) -> DataFrame:
    """Return distinct records that differ from another in one detail field, plus some false positives.

    Such a pair matches exactly on one half of the detail fields, so only two hashes per row need to be shuffled.
    """
    blocking_keys = (
        xxhash64(*SUBJECT_KEY, *half)
        for half in (REPORT_DETAILS[::2], REPORT_DETAILS[1::2])
    )
    keyed_rows = processed.select(*FIELDS, explode(array(*blocking_keys)).alias("half"))
    details_hash = xxhash64(*REPORT_DETAILS)
    blocks = keyed_rows.groupBy("half").agg(
        (F.min(details_hash) != F.max(details_hash)).alias("varies")
    )
    candidate_blocks, block_count = measured(blocks.filter("varies"), count("*"))
    return (
        KeyPrefilter(candidate_blocks, ["half"], block_count)
        .sift(keyed_rows)
        .select(*FIELDS)
        .distinct()
    )
