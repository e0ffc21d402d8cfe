"""Validate records against the rules and summarize the failures."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    size,
    struct,
    when,
)

from vigilake.functions.projection import with_columns_no_inline
from vigilake.functions.rules import (
    Rule,
    Rules,
    is_valid,
    standard_rules,
    validation_error,
)
from vigilake.schema import PROCESSED, QUARANTINE


def validate(records: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Add `validation_error`, which describes every failed rule and is null for a valid record."""
    return records.withColumn("validation_error", validation_error(rules))


def zone_name() -> Column:
    """Return the target zone for a validated record."""
    return when(col("validation_error").isNull(), PROCESSED).otherwise(QUARANTINE)


def failing(records: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Return the invalid records with their `validation_error`."""
    validated = with_columns_no_inline(
        records, {"validation_error": validation_error(rules)}
    )
    return validated.filter(col("validation_error").isNotNull())


def with_landing_timestamp(records: DataFrame) -> DataFrame:
    """Set each record's ingestion_timestamp to its file's landing time."""
    return records.withColumn("ingestion_timestamp", col("landed_at"))


def validity_counts(valid: Column) -> Sequence[Column]:
    """Return aggregate expressions for total_records, valid_records and invalid_records."""
    return (
        count("*").alias("total_records"),
        count_if(valid).alias("valid_records"),
        count_if(~valid).alias("invalid_records"),
    )


def counts_per_file(records: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Count the total, valid and invalid records in each file."""
    return (
        records.select("file_id", "landed_at", is_valid(rules).alias("valid"))
        .groupBy("file_id")
        .agg(F.min("landed_at").alias("landed_at"), *validity_counts(col("valid")))
    )


def violations(records: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Return one row per file, line and violated rule, with the offending field and value."""
    findings = (
        when(
            rule.violated,
            struct(
                *_rule_labels(rule), col(rule.field).cast("string").alias("raw_value")
            ),
        )
        for rule in rules or standard_rules()
    )
    return (
        records.filter(~is_valid(rules))
        .select("file_id", "line_no", explode(array(*findings)).alias("finding"))
        .filter(col("finding").isNotNull())
        .select("file_id", "line_no", "finding.*")
    )


def count_failure_patterns(
    records: DataFrame, rules: Rules, by: Sequence[str] = ()
) -> DataFrame:
    """Count `records` per combination of failed rules. `failed` holds a 1 or 0 flag for each rule."""
    failure_flags = array(*(rule.fails.cast("int") for rule in rules))
    return records.groupBy(*by, failure_flags.alias("failed")).agg(
        count("*").alias("records")
    )


def count_rule_failures(records: DataFrame, rules: Rules | None = None) -> DataFrame:
    """For each rule, count the records that fail it and the records that fail only that rule."""
    rules = rules or standard_rules()
    patterns = count_failure_patterns(records, rules).withColumn(
        "alone", size(array_remove("failed", 0)) == 1
    )

    def count_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("records"))), lit(0))

    def summarize_rule(index: int, rule: Rule) -> Column:
        fails = col("failed")[index] == 1
        return struct(
            *_rule_labels(rule),
            count_where(fails).alias("failed_records"),
            count_where(fails & col("alone")).alias("sole_failures"),
        )

    rule_summaries = array(
        *(summarize_rule(index, rule) for index, rule in enumerate(rules))
    )
    return patterns.agg(rule_summaries.alias("tallies")).select(inline("tallies"))


def _rule_labels(rule: Rule) -> Sequence[Column]:
    return lit(rule.name).alias("rule"), lit(rule.field).alias("field_name")
