"""Mix sources to target weights by Pareto order sampling, using built-in Spark functions.

Follows Rosén, "On sampling with probability proportional to size" (1997). The sampling plan is
computed from a few metrics per document and has one row per source. It is applied with a lookup
join, so the texts are never sorted, and are not shuffled as long as the plan can be broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    log,
    nanvl,
    regexp_count,
    row_number,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    when,
)

from rimelake.llm.columns import (
    WORD_PATTERN,
    let,
    unique_column_name,
    text_or_empty,
    deterministic_uniform,
    with_struct_fields,
)
from rimelake.operators.joins import lookup_join
from rimelake.sources.datasets import create_dataframe
from rimelake.sources.scratch import materialize, release

# The density of log(rank) is at most 1/4. For a source with n documents, bins of width
# BIN_WIDTH / sqrt(n) keep both the bin count and the documents per bin to a few times sqrt(n).
BIN_WIDTH = 16


@dataclass(frozen=True, eq=False)
class MixConfig:
    """Output size and sampling settings for a data mix.

    The mix is ``share`` times the total input size and includes each document at most
    ``max_copies`` times. ``size`` is the document size, by default its word count; use a constant 1
    to sample a fixed number of documents. Inclusion probability is proportional to ``preference``,
    a positive value such as a quality score. It defaults to the square root of the size, which
    favours full articles over fragments without letting the longest documents dominate.
    """

    share: float = 1.0
    max_copies: int = 3
    size: Column | None = None
    preference: Column | None = None
    seed: int = 0


def allocate_mix(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    config: MixConfig = MixConfig(),
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` to each document.

    The mix is divided among sources according to ``weights`` (``source``, ``weight``). Each target
    is capped at ``max_copies`` times the source's size, and the excess is redistributed by weight.
    Every document first gets ``floor(target / source_size)`` copies. To fill the remainder,
    documents are ranked by random odds divided by inclusion odds, and the prefix whose total size
    is closest to the remainder is sampled. ``taken`` is size times copies; a source's total differs
    from its target by at most half a document.

    Null is treated as a regular source, and sources without a weight are not sampled. Null or empty
    texts have size 0 and are never sampled; long texts are not truncated. Random draws depend only
    on the seed, ``doc_id`` and text, so results are reproducible, and duplicate rows tie and are
    included or excluded together as one larger document. Empty input returns no rows. Input columns
    that share a name with an output column are replaced.
    """
    if isinstance(weights, Mapping):
        pairs = [(source, float(weight)) for source, weight in weights.items()]
        weights = create_dataframe(
            docs.sparkSession, pairs, "source string, weight double"
        )
    key_col, metrics_col, plan_col = (
        unique_column_name(docs, name) for name in ("key", "own", "plan")
    )
    docs = docs.withColumns(
        {key_col: _source_key(), metrics_col: _sampling_metrics(config)}
    )
    doc_metrics = materialize(
        docs.select(col(key_col).alias("key"), f"{metrics_col}.*"), "units"
    )
    targets = _compute_source_targets(doc_metrics, weights, config)
    plan = targets.join(_compute_rank_cutoffs(doc_metrics, targets), "key", "left")
    plan = materialize(
        plan.select(col("key").alias(key_col), struct("*").alias(plan_col)), "plan"
    )
    docs = lookup_join(
        docs, plan, [key_col], shaped_like=doc_metrics.select(col("key").alias(key_col))
    )
    release(doc_metrics, targets)

    metrics = col(metrics_col)
    source_plan = col(plan_col)
    is_sampled = (
        _rank(metrics["draw"], metrics["preference"] * source_plan["scale"])
        <= source_plan["cutoff"]
    )
    copies = source_plan["whole"] + coalesce(is_sampled.cast("int"), lit(0))
    copies = when(metrics["size"] > 0, copies).otherwise(0)
    result = struct(
        metrics["size"].alias("size"),
        source_plan["source_size"].alias("source_size"),
        source_plan["target"].alias("target"),
        (copies * metrics["size"]).alias("taken"),
        copies.alias("copies"),
    )
    return with_struct_fields(docs, result).drop(key_col, metrics_col, plan_col)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    config: MixConfig = MixConfig(),
) -> DataFrame:
    """Explode the ``allocate_mix`` result into one row per copy, numbered from 1 in ``copy``."""
    allocated = allocate_mix(docs, weights, config)
    copy_numbers = F.slice(sequence(lit(1), lit(config.max_copies)), 1, col("copies"))
    return allocated.withColumn("copy", explode(copy_numbers))


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to sources in code point order, nulls last."""
    sources = (
        docs.select("source", _source_key().alias("key")).distinct().orderBy("key")
    )
    sources = materialize(sources.withColumn("range", spark_partition_id()), "sources")
    # The global window sees only one row per range partition, regardless of the number of sources.
    counts = sources.groupBy("range").count()
    partition_offset = F.sum("count").over(Window.orderBy("range")) - col("count")
    sources = sources.join(
        broadcast(counts.withColumn("earlier", partition_offset)), "range"
    )
    source_index = (
        col("earlier")
        + row_number().over(Window.partitionBy("range").orderBy("key"))
        - 1
    )
    weight = get(
        lit([float(weight) for weight in cycle]),
        (source_index % len(cycle)).cast("int"),
    )
    return sources.select("source", weight.alias("weight"))


def _source_key() -> Column:
    """Build a non-null join key from ``source``. The key for a null source sorts last."""
    return coalesce(concat(lit("0"), col("source").cast("string")), lit("1"))


def _sampling_metrics(config: MixConfig) -> Column:
    def build_metrics(size: Column) -> Column:
        preference = sqrt(size) if config.preference is None else config.preference
        preference = greatest(nanvl(preference.cast("double"), lit(0.0)), lit(1e-9))
        draw = deterministic_uniform(config.seed, "doc_id", text_or_empty())
        return struct(
            size.alias("size"), preference.alias("preference"), draw.alias("draw")
        )

    size = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN))
        if config.size is None
        else config.size
    )
    return let(greatest(size, lit(0)).cast("long"), build_metrics)


def _rank(draw: Column, probability: Column) -> Column:
    """Return random odds divided by inclusion odds: 0 if ``probability`` >= 1, null if it is 0."""
    return draw / (1 - draw) * try_divide(1 - least(probability, lit(1.0)), probability)


def _compute_source_targets(
    doc_metrics: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's target as full copies (``whole``) and a remainder to sample (``rest``).

    Inclusion probabilities of ``scale * preference`` give an expected sample size of ``rest``.
    """
    weights = weights.groupBy(_source_key().alias("key")).agg(
        F.max("weight").alias("weight")
    )
    sizes = doc_metrics.groupBy("key").agg(
        count("*").alias("documents"),
        F.sum("size").alias("source_size"),
        # Use decimals so that the result does not depend on summation order.
        F.sum((col("size") * col("preference")).cast("decimal(38,12)")).alias("mass"),
    )
    weight = col("weight")
    capacity = col("source_size") * config.max_copies
    sizes = sizes.join(weights, "key", "left").withColumn(
        "weight", greatest(weight, lit(0.0))
    )
    sizes = materialize(sizes, "source-sizes")

    # Water-filling: raise the size per unit of weight until no more sources reach their capacity.
    size_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = (weight > 0) & (weight * size_per_weight >= capacity)
        total_size, n_capped, capped_size, uncapped_weight = sizes.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, capacity).otherwise(0)),
            F.sum(when(~is_capped, weight).cast("decimal(38,18)")),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        size_per_weight = max(
            size_per_weight,
            (config.share * total_size - capped_size) / float(uncapped_weight),
        )
        prev_n_capped = n_capped

    target = least(weight * size_per_weight, capacity.cast("double"))
    full_copies = coalesce(floor(try_divide(target, col("source_size"))), lit(0)).cast(
        "int"
    )
    remainder = greatest(target - full_copies * col("source_size"), lit(0.0))
    scale = try_divide(remainder, col("mass").cast("double"))
    targets = sizes.withColumns(
        {"target": target, "whole": full_copies, "rest": remainder, "scale": scale}
    )
    targets = materialize(targets.drop("mass", "weight"), "targets")
    release(sizes)
    return targets


def _compute_rank_cutoffs(doc_metrics: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the rank of the last sampled document in each source.

    A histogram of the ranks locates the bin containing the cutoff, so only that bin is sorted.
    """
    sources_to_sample = targets.filter("rest > 0").select(
        "key", "rest", "scale", "documents"
    )
    rank = _rank(col("draw"), col("preference") * col("scale"))
    bin_id = floor(log(rank + 1e-300) * sqrt("documents") / BIN_WIDTH)
    ranked = lookup_join(
        doc_metrics.filter("size > 0"), sources_to_sample, ["key"], "inner"
    )
    ranked = ranked.select(
        "key", "rest", "size", rank.alias("rank"), bin_id.alias("bin")
    )
    source_window = Window.partitionBy("key").orderBy("rank")
    preceding_size = F.sum("size").over(source_window) - col("size")
    cutoff_bins = (
        ranked.groupBy("key", "rest", "bin")
        .agg(F.sum("size").alias("size"), F.max("rank").alias("rank"))
        .withColumns(
            {
                "missing": col("rest") - preceding_size,
                "reached": lag("rank").over(source_window),
            }
        )
        .filter("missing >= 0 AND missing <= size")
        .select("key", "bin", "missing", "reached")
    )
    bin_window = Window.partitionBy("key", "bin").orderBy("rank")
    is_closer_to_target = F.sum("size").over(bin_window) - col("size") / 2 <= col(
        "missing"
    )
    return (
        ranked.join(cutoff_bins, ["key", "bin"])
        .groupBy("key", "bin", "missing", "reached", "rank")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "cutoff", when(is_closer_to_target, col("rank")).otherwise(col("reached"))
        )
        .groupBy("key")
        .agg(F.max("cutoff").alias("cutoff"))
    )
