"""Weighted source mixing using hash-based sampling, without sorting the documents.

Each document gets a deterministic sampling hash (`draw`) from its ID. A source's target is split into full passes
over the source plus a remainder, which is filled by the documents whose hash is below a threshold. The threshold is
found from histograms of word counts by hash and applied as a filter. Samples are nested: a document selected for one
budget is also selected for every larger budget.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from vigilake.llm.corpus import coerce_text, tokenize
from vigilake.operators.skew import Series, lookup, total
from vigilake.sources.scratch import materialize, measured

SAMPLING_HASH_BITS = 60
BITS_PER_HISTOGRAM = 10

# Per-source tables are broadcast up to this size; larger ones use a shuffle join.
MOST_BROADCAST_BYTES = 32 << 20
_BYTES_PER_SOURCE = 128


@dataclass(frozen=True, eq=False)
class Census:
    """Corpus statistics: `doc_id`, `source`, `size` in words and `draw` per document, and `source_size` per source."""

    documents: DataFrame
    sources: DataFrame
    total_size: int
    source_bytes: int
    seed: int

    @classmethod
    def of(cls, docs: DataFrame, seed: int = 0) -> "Census":
        """Compute corpus statistics in a single scan of `doc_id`, `source` and `text`.

        Null text counts as zero words, and a null source is treated as its own source.
        """
        word_count = size(tokenize(coerce_text())).cast("bigint")
        documents = materialize(
            docs.select(
                "doc_id",
                col("source").cast("string"),
                word_count.alias("size"),
                _sampling_hash(seed).alias("draw"),
            )
        )
        sources, total_size, source_bytes = measured(
            documents.groupBy("source").agg(F.sum("size").alias("source_size")),
            F.sum("source_size"),
            F.sum(coalesce(octet_length("source"), lit(0)) + _BYTES_PER_SOURCE),
        )
        stats = cls(documents, sources, total_size or 0, source_bytes or 0, seed)
        return (
            replace(stats, sources=sources.coalesce(1))
            if stats.has_few_sources()
            else stats
        )

    def has_few_sources(self, rows_per_source: int = 1) -> bool:
        """Return whether a table with `rows_per_source` rows per source fits in one task and can be broadcast."""
        return self.source_bytes * rows_per_source <= MOST_BROADCAST_BYTES

    def in_order(self, sources: DataFrame, *order_by: str) -> Series:
        """Return a per-source table as a single ordered `Series`, regardless of the number of sources."""
        make_series = Series.of_few if self.has_few_sources() else Series.of
        return make_series(sources.withColumn("corpus", lit(0)), ["corpus"], order_by)

    def rotating_weights(self, weights: Sequence[float]) -> DataFrame:
        """Assign weights round-robin to the sources in code point order, nulls last."""
        sources_df = self.sources.select(
            "source", col("source").isNull().alias("unnamed")
        )
        ranked_df = (
            self.in_order(sources_df, "unnamed", "source")
            .before(rank=total(lit(1)))
            .rows
        )
        weight_idx = (coalesce("rank", lit(0)) % len(weights)).cast("int")
        return ranked_df.select(
            "source",
            lit([float(weight) for weight in weights])[weight_idx].alias("weight"),
        )

    def with_sources(
        self, rows: DataFrame, lookup_df: DataFrame, rows_per_source: int = 1
    ) -> DataFrame:
        """Inner join `rows` to `lookup_df` on `source`, keeping skewed sources distributed across tasks."""
        return lookup(
            rows,
            (
                broadcast(lookup_df)
                if self.has_few_sources(rows_per_source)
                else lookup_df
            ),
            ["source"],
            "inner",
        )


@dataclass(frozen=True, eq=False)
class MixPlan:
    """Sampling plan per `source` and `budget`: `source_size`, `target`, full `passes` and partial-pass `threshold`."""

    census: Census
    budgets: tuple[float, ...]
    thresholds: DataFrame

    def allocation(self, budget: float = 1.0) -> DataFrame:
        """Return one row per document: `doc_id`, `size`, `source_size`, `target`, `taken`, `source` and `copies`."""
        rows = self.census.with_sources(self.census.documents, self._for_budget(budget))
        sampled_words = (col("size") * _copy_count()).alias("taken")
        return rows.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "source",
            _copy_count().alias("copies"),
        )

    def apply(self, docs: DataFrame, budget: float = 1.0) -> DataFrame:
        """Resample `docs`, emitting the planned number of copies of each row and preserving all columns."""
        rows = docs.select(
            struct("*").alias("row"),
            col("source").cast("string"),
            _sampling_hash(self.census.seed).alias("draw"),
        )
        rows = self.census.with_sources(rows, self._for_budget(budget))
        return rows.select("row", explode(array_repeat(lit(0), _copy_count()))).select(
            "row.*"
        )

    def _for_budget(self, budget: float) -> DataFrame:
        if budget not in self.budgets:
            raise ValueError(
                f"The mix was planned for the budgets {self.budgets}, not for {budget}"
            )
        return self.thresholds.filter(col("budget") == budget)


def plan_mix(
    stats: Census,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    most_passes: int = 3,
) -> MixPlan:
    """Compute sampling thresholds that split each budget (a multiple of the corpus word count) by source weight.

    `weights` has `source` and `weight` columns. Sources without a positive weight are excluded, and if a source has
    several weights, the largest is used. Targets are capped at `most_passes` times the source size, and the excess is
    redistributed to the other sources by weight. Documents are never split or truncated, so a source misses its
    target by at most half a document. If including or excluding a document is equally close, it is included.

    Rows with the same ID share a hash and are sampled together; rows with a null ID are hashed by their text.
    Documents with no words are sampled normally but add nothing to the total, and a source with only such documents
    is excluded. An empty corpus yields an empty mix. Extra columns are ignored, regardless of their names.
    """
    budgets = tuple(sorted({float(budget) for budget in budgets}))
    if not budgets or budgets[0] < 0 or most_passes < 1:
        raise ValueError("A mix needs a budget, none below zero, and at least one pass")
    targets_df = _allocate_targets(stats, weights, budgets, most_passes)
    full_passes = coalesce(floor(try_divide("target", "source_size")), lit(0))
    thresholds_df = targets_df.withColumns(
        {
            "passes": full_passes.cast("int"),
            "missing": col("target") - full_passes * col("source_size"),
            "threshold": lit(0).cast("bigint"),
        }
    )
    thresholds_df, num_unresolved = measured(
        thresholds_df, count_if(col("missing") > 0)
    )
    for width in range(SAMPLING_HASH_BITS, 0, -BITS_PER_HISTOGRAM):
        if not num_unresolved:
            break
        refined_df = _refine_thresholds(stats, thresholds_df, width, len(budgets))
        thresholds_df, num_unresolved = measured(
            refined_df, count_if(col("missing") > 0)
        )
    return MixPlan(stats, budgets, thresholds_df.drop("missing"))


def _sampling_hash(seed: int) -> Column:
    doc_id = col("doc_id").cast("bigint")
    return shiftrightunsigned(
        xxhash64(lit(seed), doc_id, when(doc_id.isNull(), coerce_text())),
        64 - SAMPLING_HASH_BITS,
    )


def _copy_count() -> Column:
    return col("passes") + (col("draw") < col("threshold")).cast("int")


def _allocate_targets(
    stats: Census, weights: DataFrame, budgets: Sequence[float], most_passes: int
) -> DataFrame:
    """Allocate targets by weighted max-min fairness: each source gets equal words per unit weight, up to its capacity.

    Sources are sorted by the level at which they saturate. Each prefix gives a candidate level by assuming that its
    sources are saturated and the others share the remaining budget. Every candidate is either exact or an
    underestimate, so the true level is their maximum.
    """
    max_weights_df = weights.groupBy(col("source").cast("string").alias("source")).agg(
        F.max("weight").alias("weight")
    )
    weight = col("weight")
    capacity = col("source_size") * float(most_passes)
    weighted_df = lookup(stats.sources, max_weights_df, ["source"])
    sources = materialize(
        weighted_df.withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
    )
    active_df = sources.filter(weight > 0).withColumn("full_at", capacity / weight)
    ordered_sources = (
        stats.in_order(active_df, "full_at", "source")
        .before(full=total(capacity))
        .after(later=total(weight))
    )
    saturated_words = coalesce("full", lit(0.0))
    remaining_weight = weight + coalesce("later", lit(0.0))
    levels = ordered_sources.rows.agg(
        *(
            F.max((budget * stats.total_size - saturated_words) / remaining_weight)
            for budget in budgets
        )
    ).first()

    targets = [
        struct(
            lit(budget).alias("budget"),
            least(capacity, weight * (level or 0.0)).alias("target"),
        )
        for budget, level in zip(budgets, levels)
    ]
    return sources.select("source", "source_size", inline(array(*targets)))


def _refine_thresholds(
    stats: Census, thresholds_df: DataFrame, width: int, budgets: int
) -> DataFrame:
    """Advance each unresolved threshold to the bucket where the cumulative word count reaches the target.

    The buckets subdivide the range of 2 ** `width` hash values that starts at the current threshold.
    """
    bucket_bits = width - BITS_PER_HISTOGRAM
    remaining_words = col("missing")
    sampling_hash = col("draw")
    candidates_df = stats.with_sources(
        stats.documents, thresholds_df.filter(remaining_words > 0), budgets
    )
    in_search_range = (
        shiftright(sampling_hash, width) == shiftright("threshold", width)
    ) & (col("size") > 0)
    histogram_df = (
        candidates_df.filter(in_search_range)
        .groupBy(
            *thresholds_df.columns,
            shiftleft(shiftright(sampling_hash, bucket_bits), bucket_bits).alias(
                "bucket"
            ),
        )
        .agg(
            F.sum("size").alias("words"),
            (F.min(sampling_hash) == F.max(sampling_hash)).alias("indivisible"),
        )
    )
    bucket_words = col("words")
    preceding_words = (
        F.sum(bucket_words).over(
            Window.partitionBy("source", "budget").orderBy("bucket")
        )
        - bucket_words
    )
    boundary_df = histogram_df.withColumn(
        "missing", remaining_words - preceding_words
    ).filter((remaining_words > 0) & (remaining_words <= bucket_words))

    include_bucket = col("indivisible") & (2 * remaining_words >= bucket_words)
    refined_df = boundary_df.withColumns(
        {
            "threshold": col("bucket")
            + when(include_bucket, lit(1 << bucket_bits)).otherwise(0),
            "missing": when(col("indivisible"), 0.0).otherwise(remaining_words),
        }
    )
    return refined_df.select(thresholds_df.columns).unionByName(
        thresholds_df.filter(remaining_words <= 0)
    )
