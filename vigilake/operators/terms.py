"""Spelling variant clustering and frequent itemset mining for event terms."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    left,
    length,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from vigilake.functions.numbers import most_frequent
from vigilake.functions.text import normalise_term
from vigilake.operators.components import cluster_by_shared_keys
from vigilake.operators.skew import lookup
from vigilake.schema import SUBJECT_KEY
from vigilake.sources.scratch import materialize, measured


def map_preferred_spellings(
    processed: DataFrame, min_length: int = 5, max_length: int = 60
) -> DataFrame:
    """Cluster spellings connected by single-character edits and map each to its cluster's most frequent one.

    Terms outside the length limits are not clustered: shorter ones are abbreviations, where one letter
    changes the meaning, and longer ones are narratives.
    """
    spelling = col("spelling")
    spelling_counts = (
        processed.groupBy("adverse_event")
        .count()
        .groupBy(normalise_term(col("adverse_event")).alias("spelling"))
        .agg(F.sum("count").alias("record_count"))
    )
    edit_keys = when(
        length(spelling).between(min_length, max_length), _single_edit_keys(spelling)
    )
    members = cluster_by_shared_keys(spelling_counts, edit_keys)
    clusters = (
        members.filter("linked")
        .groupBy("cluster")
        .agg(
            most_frequent("spelling", "record_count").alias("preferred"),
            F.count("*").alias("size"),
        )
    )
    return lookup(members, clusters, ["cluster"]).select(
        "spelling",
        "record_count",
        coalesce("preferred", spelling).alias("preferred_spelling"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )


def _single_edit_keys(text: Column) -> Column:
    """Build match keys by placing a wildcard at each position, replacing either one character or none.

    Two different strings share a key if and only if they differ by one substitution, insertion or
    deletion, so no pairwise comparison is needed.
    """

    def build_wildcard_keys(width: int) -> Column:
        def build_key(position: Column) -> Column:
            remainder = concat(
                left(text, position), substr(text, position + (width + 1))
            )
            return struct(position.alias("at"), remainder.alias("rest"))

        return transform(sequence(lit(0), length(text) - width), build_key)

    return concat(build_wildcard_keys(0), build_wildcard_keys(1))


def find_frequent_term_sets(
    processed: DataFrame, min_subjects: int = 10, one_in: int = 500
) -> DataFrame:
    """Find all sets of two or more terms shared by at least `min_subjects` subjects, with support >= 1 / `one_in`.

    Each iteration extends the sets by one term. A row represents the subjects with the same frequent set
    and the same candidate extensions (`rest`). MLlib's FP-growth is not used because its tree
    is as deep as the longest list of terms, so a single placeholder subject overflows the stack.
    """
    reports = processed.select(*SUBJECT_KEY, col("adverse_event").alias("term"))
    total_subjects = reports.select(*SUBJECT_KEY).distinct().count()
    threshold = max(min_subjects, -(-total_subjects // one_in))

    # At most `one_in` * (mean reports per subject) terms meet the threshold, which bounds the size of every array below.
    common_terms = materialize(
        reports.groupBy("term").count().filter(col("count") >= threshold)
    )
    transactions = (
        reports.join(common_terms, "term", "left_semi")
        .groupBy(xxhash64(*SUBJECT_KEY), *SUBJECT_KEY)
        .agg(sort_array(collect_set("term")).alias("rest"))
        .select(
            array().cast("array<string>").alias("terms"),
            "rest",
            lit(1).alias("subjects"),
        )
    )
    results = []
    while True:
        transactions = materialize(_extend_term_sets(transactions))
        support_counts = (
            transactions.select("terms", "subjects", explode("rest").alias("term"))
            .groupBy("terms", "term")
            .agg(F.sum("subjects").alias("subject_count"))
        )
        frequent_sets, count = measured(
            support_counts.filter(col("subject_count") >= threshold), F.count("*")
        )
        results.append(frequent_sets)
        if not count:
            break
        extensions = frequent_sets.groupBy("terms").agg(
            collect_list("term").alias("extensions")
        )
        transactions = lookup(transactions, extensions, ["terms"], "inner").withColumn(
            "rest", sort_array(array_intersect("rest", "extensions"))
        )

    terms = array_append("terms", col("term"))
    return reduce(DataFrame.union, results).select(
        terms.alias("terms"),
        array_size(terms).alias("set_size"),
        "subject_count",
        (col("subject_count") / total_subjects).alias("support"),
    )


def _extend_term_sets(transactions: DataFrame) -> DataFrame:
    """Extend `terms` with each term in `rest`, keeping the terms after it as the new `rest`."""
    remaining_count = array_size("rest") - col("at") - 1
    return (
        transactions.select(
            "terms", "rest", "subjects", posexplode("rest").alias("at", "term")
        )
        .filter(remaining_count > 0)
        .groupBy(
            array_append("terms", col("term")).alias("terms"),
            F.slice("rest", col("at") + 2, remaining_count).alias("rest"),
        )
        .agg(F.sum("subjects").alias("subjects"))
    )
