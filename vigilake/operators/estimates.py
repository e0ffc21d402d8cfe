"""Single-pass estimates from fixed-size sketches, for when exact reports are too expensive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    xxhash64,
)

from vigilake.functions.dates import reporting_lag, format_utc_month
from vigilake.schema import SUBJECT_KEY

_MERGE_GROUPS = 256


def estimate_distinct_subjects(processed: DataFrame, precision: int = 13) -> DataFrame:
    """Estimate distinct subjects with events per study and month, per study, and overall.

    The HyperLogLog sketches have 2**precision registers; 13 gives a standard error of 1.2%. Rollup
    levels merge the monthly sketches instead of rescanning the records.
    """
    monthly_sketches = processed.groupBy(
        "study_id", format_utc_month("ingestion_timestamp").alias("ingestion_month")
    ).agg(
        count("*").alias("events"),
        hll_sketch_agg(xxhash64(*SUBJECT_KEY), precision).alias("subjects"),
    )
    return monthly_sketches.rollup("study_id", "ingestion_month").agg(
        F.sum("events").alias("event_count"),
        hll_sketch_estimate(hll_union_agg("subjects")).alias("approx_subjects"),
    )


def estimate_lag_percentiles(processed: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate reporting lag percentiles by severity and month, with a relative rank error of at most 1/accuracy."""
    quantiles = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    percentiles = percentile_approx("lag", list(quantiles.values()), accuracy)
    return (
        processed.withColumn("lag", reporting_lag())
        .groupBy(
            "severity", format_utc_month("ingestion_timestamp").alias("ingestion_month")
        )
        .agg(
            count("lag").alias("event_count"),
            *(percentiles[index].alias(name) for index, name in enumerate(quantiles)),
        )
        .filter(col("event_count") > 0)
    )


def estimate_frequent_errors(
    quarantine: DataFrame, inverse_support: int = 500
) -> DataFrame:
    """Return every error that occurs in at least 1/`inverse_support` of rows, and none that is half as frequent.

    A frequent-items sketch tracking k items has an error of at most 3.5/k of the row count, which here is
    under a quarter of the support threshold. Filtering at three quarters of the threshold meets both guarantees.
    """
    max_items_tracked = lit(20 * inverse_support)
    sketch = call_function(
        "approx_top_k_accumulate", col("validation_error"), max_items_tracked
    )
    # Merge sketches in two stages so that no task receives one from every partition.
    partial_sketches = (
        quarantine.withColumn("group", pmod(spark_partition_id(), _MERGE_GROUPS))
        .groupBy("group")
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
    )
    # Without a grouping key, Spark would also run the merge on empty partitions and fail as they have no sketch.
    merged_sketch = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
        F.sum("rows").alias("rows"),
    )
    top_k = call_function(
        "approx_top_k_estimate", col("sketch"), lit(2 * inverse_support)
    )
    return (
        merged_sketch.select("rows", inline(top_k))
        .filter(col("count") * (4 * inverse_support) >= col("rows") * 3)
        .select(
            col("item").alias("validation_error"), col("count").alias("approx_count")
        )
    )
