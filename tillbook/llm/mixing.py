"""Weighted source mixing: allocate a word budget to each source and sample documents to meet it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.columns import with_passthrough_columns, restore
from tillbook.llm.cube import draw_balanced_sample
from tillbook.operators.joins import lookup
from tillbook.operators.sequences import Sequences
from tillbook.sources.scratch import materialize, materialize_observed

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_DOCUMENT_KEY = ("doc_id", "source", "text_hash")


def round_robin_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign a weight to each ``source`` round-robin from ``weight_cycle``, in code point order with nulls last."""
    sources_df = docs.select(
        "source", F.col("source").isNull().alias("is_null")
    ).distinct()
    numbered_df = (
        Sequences.of_computed(sources_df, [], ["is_null", "source"])
        .with_row_number("number")
        .rows
    )
    weight_index = ((F.col("number") - 1) % len(weight_cycle)).cast("int")
    return numbered_df.select(
        "source",
        F.get(F.lit([float(weight) for weight in weight_cycle]), weight_index).alias(
            "weight"
        ),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    tolerance: float = 0.002,
    seed: int = 0,
) -> DataFrame:
    """Compute the integer ``copies`` of each document for a mix of ``share`` times the corpus word count.

    Also adds the document's ``size`` in words, and its source's ``source_size`` and ``target``. Targets are
    proportional to each source's ``weight`` in ``weights``, capped at ``max_repeats`` times the source size, with the
    excess redistributed by weight. At a sampling rate of 2.3, every document gets two copies, plus a third with
    probability 0.3. Sampling is balanced on both word and document counts to keep both totals on target.
    ``tolerance`` is the relative deviation from a source's target allowed before its last block is resampled.

    The result is deterministic for the given rows and ``seed``, regardless of row order or partitioning. Null text
    has zero words, and null sources and IDs are treated as ordinary values. Sources with no words or no positive
    weight contribute nothing, and multiple weights for a source are summed. Rows with the same ID, source and text
    are all counted and get the same number of copies. Empty input gives empty output. Existing columns are kept
    unless an output column has the same name.
    """
    keyed_df = with_passthrough_columns(
        docs, "doc_id", "source", "text", text_hash=F.xxhash64("text")
    )
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
    doc_sizes_df = keyed_df.select(*_DOCUMENT_KEY, word_count.alias("size"))
    sampling_units_df = materialize(
        doc_sizes_df.groupBy(*_DOCUMENT_KEY, "size").agg(
            F.sum("size").alias("words"), F.count("*").alias("rows")
        )
    )

    source_sizes_df = sampling_units_df.groupBy("source").agg(
        F.sum("words").alias("source_size"), F.count("*").alias("units")
    )
    source_weights_df = materialize(
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    targets_df = _with_targets(
        lookup(source_sizes_df, source_weights_df, ["source"], null_safe=True),
        share,
        max_repeats,
    )

    sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    candidates_df = lookup(
        sampling_units_df, targets_df, ["source"], null_safe=True
    ).withColumns(
        {
            "stratum": F.col("source"),
            "chance": sampling_rate - F.floor(sampling_rate),
            "lot": F.xxhash64(F.lit(seed), *_DOCUMENT_KEY),
            "slack": F.col("target") * tolerance,
        }
    )
    copies = (F.floor(sampling_rate) + F.col("chance")).cast("int").alias("copies")
    copies_df = draw_balanced_sample(candidates_df, ["words", "rows"]).select(
        *_DOCUMENT_KEY, "size", "source_size", "target", copies
    )
    plan_df = lookup(keyed_df.drop("text"), copies_df, _DOCUMENT_KEY, null_safe=True)
    return restore(plan_df, docs, "size", "source_size", "target", "copies")


def mix(docs: DataFrame, weights: DataFrame, **options: float) -> DataFrame:
    """Replicate each original row by the number of copies that ``plan_mix`` assigns with the same options."""
    plan_df = plan_mix(
        with_passthrough_columns(docs, "doc_id", "source", "text"), weights, **options
    )
    return restore(
        plan_df.withColumn(
            "copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
        ),
        docs,
    )


def _with_targets(sources_df: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Add ``target`` by water-filling: raise words per unit weight until uncapped sources use the remaining budget."""
    sources_df, totals = materialize_observed(sources_df, words=F.sum("source_size"))
    budget = share * (totals["words"] or 0)
    weight = F.coalesce(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * max_repeats

    def compute_next_level(level: float) -> Column:
        is_capped = weight * level >= cap
        remaining_budget = budget - F.sum(F.when(is_capped, cap).otherwise(0))
        return F.coalesce(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight))),
            F.lit(level),
        )

    level = 0.0
    while (
        new_level := sources_df.agg(compute_next_level(level)).first()[0]
    ) > level * (1 + 1e-14):
        level = new_level
    return sources_df.withColumn("target", F.least(weight * level, cap)).drop("weight")
