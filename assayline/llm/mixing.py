"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source contributes all its documents once per full epoch of its target, then fills the remainder with the documents
that have the smallest exponential keys. The cutoff key is found with prefix sums over coarse bins, then over the fine
bins of the boundary bin, and finally over individual keys. This avoids sorting a skewed source in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayline.llm.corpus import null_to_empty
from assayline.llm.frames import unique_column_name, with_struct_fields
from assayline.llm.words import extract_tokens
from assayline.operators.skew import join_salted
from assayline.sources.scratch import materialize, staged

# Bins per unit of log key at each refinement level. A bin at the finest level holds under 0.01% of its source.
_BINS_PER_UNIT = (16, 4096)
_LEAST_QUALITY, _GREATEST_QUALITY = 1e-9, 1e9


def cyclic_source_weights(weights: Sequence[float]) -> Column:
    """Assign weights to sources round-robin, with sources ordered by code point and nulls last."""
    return F.lit([float(weight) for weight in weights])[
        F.col("source_rank") % len(weights)
    ]


def prose_quality() -> Column:
    """Return a cheap quality weight: 1 for plain prose, falling to 0.5 when 5% of the bytes are symbols."""
    text = null_to_empty("text")
    symbol_count = F.octet_length(text) - F.octet_length(
        F.regexp_replace(text, r"[!#$%&*<>|]+", "")
    )
    return 1 / (1 + 20 * (symbol_count / F.greatest(F.octet_length(text), F.lit(1))))


def plan_mix(
    documents: DataFrame,
    source_weight: Column,
    quality: Column,
    budget: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` to documents; sizes are counted in words.

    A total of ``budget`` times the corpus word count is allocated across sources by ``source_weight``, an expression
    over ``source``, ``source_rank`` and ``source_size``. Each target is capped at ``max_epochs`` times the source size,
    and the excess is redistributed by weight. In the final partial epoch, documents with a higher ``quality`` are more
    likely to be sampled. A source's ``taken`` total differs from its target by at most half the size of the last draw.

    A null source is treated as a regular source. Sources without a positive weight contribute nothing, documents
    without a positive quality are sampled last, and null or blank texts are never sampled. Sampling is deterministic:
    random draws depend only on the seed, id and text, so rows with the same id and text are sampled together. Empty
    input returns no rows.
    """
    group_col, key_col, plan_col = (
        unique_column_name(documents, prefix) for prefix in ("group", "key", "plan")
    )
    sampling_fields = F.struct(
        F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1")).alias(group_col),
        _log_sampling_key(quality, seed).alias(key_col),
        F.size(extract_tokens(null_to_empty("text"))).cast("long").alias("size"),
    )
    keyed = with_struct_fields(documents, sampling_fields)
    with staged(
        keyed.select(
            F.col(group_col).alias("group"),
            "source",
            F.col(key_col).alias("key"),
            "size",
        )
    ) as keys:
        with staged(
            _compute_source_targets(keys, source_weight, budget, max_epochs)
        ) as targets:
            with_cutoffs = targets.join(
                _compute_sampling_cutoffs(keys, targets), "group", "left"
            )
            plan_fields = F.struct("source_size", "target", "epochs", "cutoff")
            plans = materialize(
                with_cutoffs.select(
                    F.col("group").alias(group_col), plan_fields.alias(plan_col)
                )
            )

    plan = F.col(plan_col)
    is_sampled = F.coalesce(F.col(key_col) < plan.cutoff, F.lit(False))
    copies = (
        F.when(F.col("size") > 0, plan.epochs + is_sampled.cast("int"))
        .otherwise(0)
        .cast("int")
    )
    output_cols = {
        "source_size": plan.source_size,
        "target": plan.target,
        "copies": copies,
        "taken": copies * F.col("size"),
    }
    return (
        join_salted(keyed, plans, group_col, "inner")
        .withColumns(output_cols)
        .drop(group_col, key_col, plan_col)
    )


def explode_copies(mix_plan: DataFrame) -> DataFrame:
    """Expand a mix plan by repeating each row ``copies`` times."""
    copy_col = unique_column_name(mix_plan, "copy")
    return mix_plan.withColumn(
        copy_col, F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).drop(copy_col)


def _log_sampling_key(quality: Column, seed: int) -> Column:
    """Return the log of an exponential variate with rate ``quality``."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2.0**52
    return F.ln(
        -F.ln(uniform)
        / F.least(_clamp_min(quality, _LEAST_QUALITY), F.lit(_GREATEST_QUALITY))
    )


def _clamp_min(weight: Column, min_value: float) -> Column:
    """Clamp ``weight`` to at least ``min_value``, which also replaces null and NaN."""
    return F.greatest(
        F.nanvl(weight.cast("double"), F.lit(min_value)), F.lit(min_value)
    )


def _compute_source_targets(
    keys: DataFrame, source_weight: Column, budget: float, max_epochs: int
) -> DataFrame:
    """Return one row per source, with its target split into full ``epochs`` and a remainder, ``rest``.

    Uses water-filling: sources reach their caps in order of cap / weight. For each source, assuming all earlier sources
    are capped gives a candidate level in words per unit of weight. The highest level is the one that uses up the budget.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    cap = (size * max_epochs).cast("double")
    global_window = Window.partitionBy()
    running_window = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last(), "group")
    remaining_words = budget * F.sum(size).over(global_window) - (
        F.sum(cap).over(running_window) - cap
    )
    remaining_weight = F.sum(weight).over(global_window) - (
        F.sum(weight).over(running_window) - weight
    )
    return (
        keys.groupBy("group", "source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_rank", F.row_number().over(Window.orderBy("group")) - 1)
        .withColumn("weight", _clamp_min(source_weight, 0))
        .withColumn(
            "level", F.when(weight > 0, remaining_words / remaining_weight).otherwise(0)
        )
        .withColumn("target", F.least(cap, weight * F.max("level").over(global_window)))
        .withColumn("epochs", F.floor(F.try_divide("target", size)))
        .select(
            "group",
            "source_size",
            "target",
            "epochs",
            (F.col("target") - F.col("epochs") * size).alias("rest"),
        )
    )


def _compute_sampling_cutoffs(keys: DataFrame, targets: DataFrame) -> DataFrame:
    """Find each source's cutoff key, such that the total size below it is closest to the remainder of the target."""
    size, remaining = F.col("size"), F.col("rest")

    def remaining_before(order_col: str) -> Column:
        return remaining - (
            F.sum(size).over(Window.partitionBy("group").orderBy(order_col)) - size
        )

    def assign_bins(bins_per_unit: int) -> DataFrame:
        return keys.filter(size > 0).withColumn(
            "bin", F.floor(F.col("key") * bins_per_unit)
        )

    boundary_bins, bins_per_unit = (
        targets.select("group", F.lit(0).alias("bin"), "rest"),
        0,
    )
    for next_bins_per_unit in _BINS_PER_UNIT:
        boundary_bins = (
            assign_bins(bins_per_unit)
            .groupBy(
                "group",
                "bin",
                F.floor(F.col("key") * next_bins_per_unit).alias("finer"),
            )
            .agg(F.sum(size).alias("size"))
            .join(boundary_bins, ["group", "bin"])
            .withColumn("rest", remaining_before("finer"))
            .filter((remaining >= 0) & (remaining < size))
            .select("group", F.col("finer").alias("bin"), "rest")
        )
        bins_per_unit = next_bins_per_unit
    first_excluded_key = F.min(F.when(2 * remaining <= size, F.col("key")))
    return (
        assign_bins(bins_per_unit)
        .join(boundary_bins, ["group", "bin"])
        .groupBy("group", "bin", "rest", "key")
        .agg(F.sum(size).alias("size"))
        .withColumn("rest", remaining_before("key"))
        .groupBy("group")
        .agg(
            F.coalesce(first_excluded_key, (F.max("bin") + 1) / bins_per_unit).alias(
                "cutoff"
            )
        )
    )
