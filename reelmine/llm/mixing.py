"""Mix sources to target weights with capped water-filling, using only native Spark expressions.

A word budget is allocated across sources by weight. A source that would exceed the maximum number
of epochs is clamped to that cap, and its excess is redistributed to the other sources in proportion
to their weights, until no source exceeds its cap.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmine.llm.columns import WORD_PATTERN, text_or_empty
from reelmine.plans.joins import lookup_join
from reelmine.plans.ranking import numbered, with_running_totals, top_n_per_group
from reelmine.plans.scratch import materialize, materialize_with_metrics
from reelmine.settings import require_positive

# Maximum candidate documents per source for filling the gap between the cutoff and the target.
_MAX_GAP_FILLERS = 64


@dataclass(frozen=True)
class Mixture:
    """Configuration for a data mixture.

    ``weights`` has columns ``source, weight``; null is treated as a regular source. Weights of
    duplicate sources are summed, and sources without a positive weight are excluded. The target size
    is ``budget`` times the corpus word count; the mix falls short only if every source is capped.
    """

    weights: DataFrame
    budget: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        require_positive(budget=self.budget, max_epochs=self.max_epochs)


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, assigning weights round-robin in code point order, nulls last."""
    sources = materialize(docs.select("source").distinct())
    ranked = numbered(sources, [], [F.asc_nulls_last("source")], "rank")
    weight_idx = ((F.col("rank") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source", F.lit([float(w) for w in weights])[weight_idx].alias("weight")
    )


def plan_mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute each row's copy count, as ``doc_id, source, size, source_size, target, copies``.

    Sizes are in words. Every document is included once per full epoch of its source. For the
    fractional epoch, documents are sampled in seeded random order while they fit the target. The
    next few are then used to fill the remaining gap greedily, so a source never misses its target
    by more than half a document. The result is deterministic for the same rows and seed.

    Text that is null or has no words has size 0 and is never sampled. Duplicate rows (same id,
    source and text) are all counted and get the same number of copies. Other columns are ignored.
    """
    doc_sizes = materialize(
        docs.select("doc_id", "source", *_sampling_keys(), _size().alias("size"))
    )
    with_quotas = lookup_join(
        doc_sizes, _compute_quotas(doc_sizes, mixture), "source_key"
    )
    copies = F.when(F.col("size") > 0, _copy_count()).otherwise(0).alias("copies")
    return with_quotas.select(
        "doc_id", "source", "size", "source_size", "target", copies
    )


def mix_documents(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Replicate each row, with all its columns, by the copy count that ``plan_mix`` assigns it.

    The copy count depends only on the row and its source's quota, so texts are not shuffled as long
    as the per-source quota table is small enough for Spark to broadcast.
    """
    quotas = _compute_quotas(
        materialize(docs.select(*_sampling_keys(), _size().alias("size"))), mixture
    )
    rows = docs.where(text_or_empty().rlike(WORD_PATTERN)).select(
        F.struct("*").alias("row"), *_sampling_keys()
    )
    repeats = F.explode(F.array_repeat(F.lit(True), _copy_count().cast("int")))
    return (
        lookup_join(rows, quotas, "source_key").select("row", repeats).select("row.*")
    )


def _size() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")


def _source_key() -> Column:
    return F.expr("coalesce(concat('=', source), '') AS source_key")


def _sampling_keys() -> list[Column]:
    return [_source_key(), F.xxhash64("doc_id", text_or_empty()).alias("row_hash")]


def _copy_count() -> Column:
    draw_sql = "xxhash64(seed, row_hash)"
    return F.expr(
        f"epochs + if({draw_sql} < cutoff OR array_contains(fillers, {draw_sql}), 1, 0)"
    )


def _compute_quotas(doc_sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute each source's size, target, full ``epochs`` and the draws that get an extra copy.

    A draw is a seeded row hash. It gets an extra copy if it is below ``cutoff`` or in ``fillers``.
    """
    weights = mixture.weights.groupBy(_source_key()).agg(
        F.expr("double(sum(weight)) AS weight")
    )
    sources, metrics = materialize_with_metrics(
        doc_sizes.groupBy("source_key")
        .agg(F.expr("sum(size) AS source_size"))
        .join(weights, "source_key", "left")
        .withColumn("weight", F.expr("greatest(nanvl(weight, 0), 0)"))
        .withColumn("cap", F.col("source_size") * float(mixture.max_epochs)),
        size="coalesce(sum(source_size), 0)",
    )
    level = _compute_water_filling_level(sources, mixture.budget * metrics["size"])
    allocation = F.when(
        F.col("weight") > 0, F.least("cap", F.col("weight") * level)
    ).otherwise(0.0)
    seed = F.lit(mixture.seed).cast("long")
    targets = sources.select(
        "source_key", "source_size", allocation.alias("target")
    ).withColumns(
        {
            "epochs": F.expr("coalesce(floor(try_divide(target, source_size)), 0)"),
            "seed": seed,
        }
    )

    draws = doc_sizes.groupBy(
        "source_key", F.xxhash64(seed, "row_hash").alias("draw")
    ).agg(F.expr("sum(size) AS size"))
    over_target = (
        lookup_join(
            with_running_totals(draws, ["source_key"], ["draw"], taken="size"),
            targets,
            "source_key",
        )
        .withColumn("gap", F.expr("target - epochs * source_size - (taken - size)"))
        .where("size > gap AND size > 0")
    )
    cutoffs = (
        top_n_per_group(over_target, ["source_key"], ["draw"], _MAX_GAP_FILLERS)
        .groupBy("source_key")
        .agg(F.expr("sort_array(collect_list(struct(draw, size, gap))) AS next"))
        .select(
            "source_key",
            F.expr("next[0].draw AS cutoff"),
            _select_gap_fillers(F.col("next")),
        )
    )
    return materialize(targets.join(cutoffs, "source_key", "left"))


def _select_gap_fillers(candidates: Column) -> Column:
    """Greedily select candidates that fit the gap. The last may overshoot if that reduces the error."""

    def make_state(*values: Column) -> Column:
        names = "gap", "taken", "miss", "best"
        return F.struct(*(value.alias(name) for value, name in zip(values, names)))

    def update_state(acc: Column, candidate: Column) -> Column:
        remaining = acc.gap - candidate["size"]
        selected = F.concat(acc.taken, F.array(candidate.draw))
        fits = remaining >= 0
        is_best = F.abs(remaining) < acc.miss
        return make_state(
            F.when(fits, remaining).otherwise(acc.gap),
            F.when(fits, selected).otherwise(acc.taken),
            F.least(F.abs(remaining), acc.miss),
            F.when(is_best, selected).otherwise(acc.best),
        )

    gap = candidates[0].gap
    empty = F.array().cast("array<long>")
    return F.aggregate(
        candidates, make_state(gap, empty, gap, empty), update_state
    ).best.alias("fillers")


def _compute_water_filling_level(sources: DataFrame, budget: float) -> float:
    """Return the number of words per unit of weight allocated to each source below its cap.

    Each iteration clamps the sources that reach their cap at the current level and redistributes
    the remaining budget. The level never decreases, so the loop ends once no new source is clamped.
    """
    level, n_clamped = 0.0, -1
    while True:
        is_clamped = F.col("cap") <= F.col("weight") * level
        stats_df = sources.where("weight > 0").agg(
            F.count_if(is_clamped).alias("n_clamped"),
            F.sum(F.when(is_clamped, F.col("cap")).otherwise(0.0)).alias(
                "clamped_words"
            ),
            F.sum(F.when(~is_clamped, F.col("weight"))).alias("free_weight"),
        )
        stats = stats_df.first()
        if stats.free_weight is None:
            return float("inf")
        if stats.n_clamped <= n_clamped:
            return level
        level = (budget - stats.clamped_words) / stats.free_weight
        n_clamped = stats.n_clamped
