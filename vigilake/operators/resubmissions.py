"""Detect quarantined records that the sender later resubmitted with one field corrected.

Each row is exploded into six match keys, each excluding one field. Rows that share a match key form
a timeline, and each quarantined row looks ahead in it for matches, so the cost scales with the
number of rows rather than the number of row pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, posexplode, struct, when, xxhash64

from vigilake.operators.duplicates import all_fields_except
from vigilake.operators.sieve import KeyPrefilter
from vigilake.operators.skew import Series, lookup, partial_min, total
from vigilake.schema import FIELDS, PROCESSED_COLUMNS
from vigilake.sources.scratch import materialize, measured


def find_resubmissions(quarantine: DataFrame, processed: DataFrame) -> DataFrame:
    """Return quarantined rows that match a later accepted record on exactly five fields.

    `candidates` counts those records, and `first_resubmitted_at` is when the first was ingested.
    """
    matches = (
        _find_later_matches(*_filter_shared_match_keys(quarantine, processed))
        .groupBy("row")
        .agg(
            F.sum("candidates").alias("candidates"),
            F.min("first_candidate").alias("first_resubmitted_at"),
        )
        .filter(col("candidates") > 0)
        .select("row.*", "candidates", "first_resubmitted_at")
    )
    return lookup(
        quarantine.select(*PROCESSED_COLUMNS), matches, PROCESSED_COLUMNS, "inner"
    )


def _build_match_keys(records: DataFrame) -> DataFrame:
    """Explode each record into six match keys, one per excluded field, keeping the source `row` and its `time`.

    `value` holds the excluded field, `rest` the other five, and `hash` their hash.
    `nulls` counts the null fields among all six.
    """
    hashes = array(*(xxhash64(*all_fields_except(name)) for name in FIELDS))
    excluded_index = col("left_out")
    return records.select("*", posexplode(hashes).alias("left_out", "hash")).select(
        struct(*PROCESSED_COLUMNS).alias("row"),
        col("ingestion_timestamp").alias("time"),
        array(*FIELDS)[excluded_index].alias("value"),
        array(
            *(
                when(excluded_index != index, col(name))
                for index, name in enumerate(FIELDS)
            )
        ).alias("rest"),
        sum(col(name).isNull().cast("int") for name in FIELDS).alias("nulls"),
        "hash",
    )


def _filter_shared_match_keys(
    quarantine: DataFrame, processed: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each zone's distinct match key rows, prefiltered to hashes that may also occur in the other zone."""
    # Nulls never match, so only the excluded field may be null.
    rejected = (
        _build_match_keys(quarantine)
        .filter(col("nulls") == col("value").isNull().cast("int"))
        .drop("nulls")
    )
    prefilter = KeyPrefilter(rejected, ["hash"], quarantine.count() * len(FIELDS))
    accepted, accepted_count = measured(
        prefilter.sift(_build_match_keys(processed).drop("row", "nulls")), count("*")
    )
    rejected = materialize(
        KeyPrefilter(accepted, ["hash"], accepted_count).sift(rejected).distinct()
    )
    return rejected, materialize(
        lookup(
            accepted, rejected.select("hash").distinct(), ["hash"], "left_semi"
        ).distinct()
    )


def _find_later_matches(rejected: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the count and earliest time of later records with a different value, per quarantined row and match key."""
    record_key = ["rest", "value"]
    time = col("time")
    is_accepted = ~col("quarantined")
    last_seen = accepted.groupBy(*record_key).agg(F.max(time).alias("last_seen"))
    combined = accepted.unionByName(rejected, allowMissingColumns=True).withColumn(
        "quarantined", col("row").isNotNull()
    )
    # On timestamp ties, accepted rows sort before quarantined rows so that they do not count as later.
    timelines = Series.of(
        lookup(combined, last_seen, record_key),
        ["hash", "rest"],
        ["time", "quarantined", "value"],
    )

    # Count each record only at its last occurrence to avoid double counting.
    lookahead = timelines.after(
        later_records=total((is_accepted & (time == col("last_seen"))).cast("int")),
        next=partial_min(when(is_accepted, struct("time", "value"))),
    )
    # An exact duplicate (all six fields equal) is on the same timeline but is not a candidate. If it
    # comes next, the first candidate is at the next change in the accepted value.
    next_differs = ~(col("next.value") == col("value")).eqNullSafe(True)
    lookahead = lookahead.after(
        next_change=partial_min(when(is_accepted & next_differs, col("next.time")))
    )
    has_later_duplicate = (
        (col("value").isNotNull() & (col("last_seen") > time))
        .eqNullSafe(True)
        .cast("int")
    )
    return lookahead.rows.filter("quarantined").select(
        "row",
        (col("later_records") - has_later_duplicate).alias("candidates"),
        when(next_differs, col("next.time"))
        .otherwise(col("next_change"))
        .alias("first_candidate"),
    )
