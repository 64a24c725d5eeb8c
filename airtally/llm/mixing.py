"""Source mixing to target weights, using only DataFrame operations and without sorting the documents.

Each document gets a deterministic sampling hash. A source is repeated for as many full epochs as fit its target, and
the remainder is filled with documents whose hash is below a threshold. The threshold is found by histogram
refinement: tokens are summed by source and hash prefix, and only the bucket containing the target is split further.
Hashes are stable, so the mix for a smaller target is a subset of the mix for a larger one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.balance import broadcast_if_small, semi_join
from airtally.functions.numbers import array_literal
from airtally.llm.documents import (
    doc_key_columns,
    stored,
    unique_column_name,
    text_or_empty,
)
from airtally.operators.ranking import with_global_row_number
from airtally.scratch import checkpoint

SourceWeights = Mapping[str | None, float] | Sequence[float]

_DRAW_BITS, _BUCKET_BITS = 60, 12


def word_count() -> Column:
    """Count the words in a document, delimited by ASCII whitespace."""
    return F.regexp_count(text_or_empty(), F.lit(r"\S+")).cast("bigint")


def document_sampling_hash(seed: int = 0) -> Column:
    """Return a hash in [0, 2^60) that depends only on the document key and the seed."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *doc_key_columns()), 64 - _DRAW_BITS
    )


def mix_sources(
    docs: DataFrame,
    weights: SourceWeights,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    token_count: Column | None = None,
    sampling_hash: Column | None = None,
) -> DataFrame:
    """Compute the number of ``copies`` of each document in a mix of ``budget_share`` times the corpus size.

    ``weights`` is either a mapping from ``source`` to weight, with unlisted sources getting 0, or a sequence that is
    cycled over the sources in code-point order. Null is treated as a regular source and sorts last. Each source is
    capped at ``max_epochs`` epochs, and any shortfall is redistributed to the others by weight. ``token_count``
    defaults to ``word_count``, with null treated as 0, and ``sampling_hash`` defaults to ``document_sampling_hash``.

    Adds ``size``, ``source_size``, the source's ``target`` and ``copies``. Documents are never split, and rows with
    the same hash, such as duplicates, are sampled as a group; a source misses its target by at most half of one group.
    Null ids, duplicate rows, extra columns and empty tables follow the rules in ``airtally.llm``.
    """
    token_count = F.coalesce(
        (word_count() if token_count is None else token_count).cast("bigint"), F.lit(0)
    )
    sampling_hash = document_sampling_hash() if sampling_hash is None else sampling_hash
    doc_stats = stored(
        docs.select("source", token_count.alias("size"), sampling_hash.alias("draw"))
    )
    sources = _with_weights(
        doc_stats.groupBy("source").agg(F.sum("size").alias("source_size")), weights
    )
    thresholds = find_sampling_thresholds(
        doc_stats, allocate_budget(sources, budget_share, max_epochs)
    )

    join_key = unique_column_name()
    plan_name = unique_column_name()
    plans = broadcast_if_small(
        thresholds.select(
            _null_safe_source_key().alias(join_key), F.struct("*").alias(plan_name)
        ),
        row_weight=8,
    )
    plan = F.col(plan_name)
    copies = plan.epochs + (sampling_hash < plan.threshold).cast("bigint")
    new_cols = {
        "size": token_count,
        "source_size": plan.source_size,
        "target": plan.target,
        "copies": copies,
    }
    return (
        docs.withColumn(join_key, _null_safe_source_key())
        .join(plans, join_key)
        .withColumns(new_cols)
        .drop(join_key, plan_name)
    )


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Explode the output of ``mix_sources`` into one row per copy, numbered from 1 in ``epoch``."""
    return mixed_docs.filter("copies > 0").withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), "copies"))
    )


def allocate_budget(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add a token ``target`` to rows of ``source_size`` and ``weight``, using water-filling.

    Each target is the weight times a common scale factor, capped at ``max_epochs`` times the source size. The scale
    factor is increased until the set of capped sources stops changing.
    """
    sources = checkpoint(sources)
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        aggs = (
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        )
        total_tokens, capped_tokens, uncapped_weight = (
            value or 0 for value in sources.agg(*aggs).first()
        )
        next_scale = (
            (budget_share * total_tokens - capped_tokens) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.withColumn("target", F.least(cap, weight * scale))
        scale = next_scale


def find_sampling_thresholds(doc_stats: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the number of full ``epochs`` and a hash ``threshold`` to rows of ``source``, ``source_size`` and ``target``.

    ``doc_stats`` has each document's ``source``, ``size`` and sampling hash (``draw``). The closest match to a target
    takes every document ``epochs`` times, plus one more copy of those whose hash is below ``threshold``. A source may
    have multiple targets, e.g. for nested training sets; they share the same histograms.
    """
    target_tokens = F.round("target").cast("bigint")
    source_tokens = F.greatest("source_size", F.lit(1))
    targets = targets.withColumns(
        {
            "group": _null_safe_source_key(),
            "epochs": F.call_function("div", target_tokens, source_tokens),
            "part": target_tokens % source_tokens,
        }
    )
    pending = targets.select(
        "group",
        "part",
        F.col("part").alias("left"),
        F.lit(0).cast("bigint").alias("prefix"),
    )
    pending, resolved = pending.distinct(), []
    for shift in range(_DRAW_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        buckets = pending.join(
            _build_histograms(doc_stats, pending, shift), ["group", "prefix"]
        )
        buckets = buckets.withColumn("left", F.col("left") - F.col("before"))
        boundary = checkpoint(
            buckets.filter(F.col("left").between(0, F.col("tokens") - 1))
        )

        threshold = F.col("lowest") + (2 * F.col("left") > F.col("tokens")).cast(
            "bigint"
        )
        resolved.append(
            boundary.filter("lowest = highest").select(
                "group", "part", threshold.alias("threshold")
            )
        )
        pending = boundary.filter("lowest < highest").select(
            "group", "part", "left", F.col("bucket").alias("prefix")
        )
        if pending.isEmpty():
            break
    thresholds = targets.join(
        reduce(DataFrame.union, resolved), ["group", "part"], "left"
    )
    return thresholds.fillna({"threshold": 0}).drop("group", "part")


def _build_histograms(
    doc_stats: DataFrame, boundaries: DataFrame, shift: int
) -> DataFrame:
    """Sum tokens per ``bucket`` within the given hash prefixes, with the total of preceding buckets in ``before``."""

    def aggregate_buckets(df: DataFrame) -> DataFrame:
        aggs = (
            F.sum("size").alias("tokens"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
        return df.groupBy(
            "group", "prefix", F.shiftright("draw", shift).alias("bucket")
        ).agg(*aggs)

    keyed_stats = doc_stats.withColumns(
        {
            "group": _null_safe_source_key(),
            "prefix": F.shiftright("draw", shift + _BUCKET_BITS),
        }
    )
    cumulative_tokens = F.sum("tokens").over(
        Window.partitionBy("group", "prefix").orderBy("bucket")
    )
    return semi_join(
        keyed_stats, boundaries.select("group", "prefix"), aggregate_buckets
    ).withColumn("before", cumulative_tokens - F.col("tokens"))


def _with_weights(sources: DataFrame, weights: SourceWeights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("weights must be given, and none may be negative")
    if isinstance(weights, Mapping):
        cases = (
            F.when(F.col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    weight = F.get(
        array_literal(values, "double"),
        ((F.col("position") - 1) % len(values)).cast("int"),
    )
    return (
        with_global_row_number(sources, [F.asc_nulls_last("source")])
        .withColumn("weight", weight)
        .drop("position")
    )


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return F.struct("source")
