"""Skew-resistant joins for data in which one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.plans.scratch import materialize
from reelmine.settings import TILE_SIDE, get_parallelism

# Bloom filter size, in 64-bit words.
_BLOOM_FILTER_WORDS = 1 << 17


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``df``, which may have hot keys, with ``lookup_df``, which has few rows per key.

    Spark broadcasts ``lookup_df`` if it is small enough. Otherwise adaptive query execution splits
    the skewed partition across tasks, but only if both sides come directly from a shuffle and no
    later step relies on the join's output partitioning. An aggregation on the same key, before or
    after the join, would silently disable this optimization. Joining on ``greatest(key, key)``
    keeps it enabled, because that expression equals the key but matches no other partitioning.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_{key}_sought" for key in keys}
    condition = " AND ".join(
        f"greatest({key}, {key}) = greatest({alias}, {alias})"
        for key, alias in key_aliases.items()
    )
    joined = df.join(lookup_df.withColumnsRenamed(key_aliases), F.expr(condition), how)
    return joined.drop(*key_aliases.values())


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Filter ``df`` to the rows whose key may be in ``keys_df``, without shuffling ``df``.

    The keys are broadcast as a Bloom filter of bounded size. There are no false negatives, but the
    false positive rate grows with the number of keys, so an exact join must follow.
    """
    keys = [on] if isinstance(on, str) else list(on)
    dtypes = dict(df.dtypes)
    key_hash = (
        "xxhash64("
        + ", ".join(f"try_cast({key} AS {dtypes[key]})" for key in keys)
        + ")"
    )
    word_index = f"pmod(shiftright({key_hash}, 12), {_BLOOM_FILTER_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))" for shift in (0, 6)
    )
    bloom_filter = keys_df.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    might_contain = F.expr(f"{word_index} = _word AND (_bits | {bitmask}) = _bits")
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def tiled_self_join(
    df: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    group_sizes: DataFrame | None = None,
    active: str | None = None,
) -> DataFrame:
    """Generate all row pairs within each group, distributing large groups across tasks.

    The result has ``group_cols`` and two copies of every other column, suffixed ``_a`` and ``_b``,
    with the smaller ``id_col`` on the ``_a`` side. If ``active`` names a boolean column, only pairs
    with at least one active row are generated.

    Each group is hashed into blocks of about ``TILE_SIDE`` rows. If the ``group_size`` of the large
    groups is already known, pass it in ``group_sizes`` to avoid recounting.
    """
    block_rows = TILE_SIDE.of(df)
    is_large = f"group_size > {block_rows}"
    if group_sizes is None:
        group_counts = df.groupBy(*group_cols).agg(F.expr("count(*) AS group_size"))
        group_sizes = materialize(group_counts.where(is_large))
    n_blocks = group_sizes.where(is_large).selectExpr(
        *group_cols, f"int(ceil(group_size / {block_rows})) AS _n"
    )
    blocked_df = lookup_join(df, n_blocks, group_cols, "left").selectExpr(
        *df.columns,
        f"int(pmod(xxhash64({id_col}), coalesce(_n, 1))) AS _block",
        "sequence(0, coalesce(_n, 1) - 1) AS _all_blocks",
    )
    value_cols = [name for name in df.columns if name not in group_cols]
    if active is None:
        return _pair_all_blocks(blocked_df, group_cols, value_cols, id_col)
    return _pair_active_rows(blocked_df, group_cols, value_cols, id_col, active)


def _alias_with_suffix(names: Iterable[str], suffix: str) -> list[str]:
    return [f"{name} AS {name}_{suffix}" for name in names]


def _pair_all_blocks(
    blocked_df: DataFrame, group_cols: Sequence[str], value_cols: list[str], id_col: str
) -> DataFrame:
    """Self-join with one join key per pair of blocks. Both sides reuse the same shuffle."""
    tile_key = [*group_cols, "_low", "_high"]
    payload_cols = [*value_cols, "_block"]
    block_pair = "least(_block, _other) AS _low", "greatest(_block, _other) AS _high"
    tiled_df = (
        blocked_df.withColumn("_other", F.explode("_all_blocks"))
        .selectExpr(*group_cols, *payload_cols, *block_pair)
        .repartition(get_parallelism(blocked_df), *tile_key)
    )
    left, right = (
        tiled_df.selectExpr(*tile_key, *_alias_with_suffix(payload_cols, side))
        for side in "ab"
    )
    return (
        left.join(right.hint("merge"), tile_key)
        .where(f"{id_col}_a < {id_col}_b AND (_block_a != _block_b OR _low = _high)")
        .drop("_low", "_high", "_block_a", "_block_b")
    )


def _pair_active_rows(
    blocked_df: DataFrame,
    group_cols: Sequence[str],
    value_cols: list[str],
    id_col: str,
    active: str,
) -> DataFrame:
    """Replicate active rows to every block of their group and join them with each block's rows."""
    tile_key = [*group_cols, "_block"]
    n_partitions = get_parallelism(blocked_df)
    replicas = blocked_df.where(active).withColumn("_block", F.explode("_all_blocks"))
    replicas = replicas.selectExpr(
        *tile_key, *_alias_with_suffix(value_cols, "guest")
    ).repartition(n_partitions, *tile_key)
    originals = blocked_df.selectExpr(
        *tile_key, *_alias_with_suffix(value_cols, "host")
    ).repartition(n_partitions, *tile_key)
    replica_first = f"{id_col}_guest < {id_col}_host"
    return (
        replicas.join(originals.hint("merge"), tile_key)
        .where(f"{replica_first} OR NOT {active}_host")
        .selectExpr(
            *group_cols,
            *(
                f"if({replica_first}, {name}_guest, {name}_host) AS {name}_a"
                for name in value_cols
            ),
            *(
                f"if({replica_first}, {name}_host, {name}_guest) AS {name}_b"
                for name in value_cols
            ),
        )
    )


def apply_in_shards(
    work_df: DataFrame,
    shared_df: DataFrame,
    on: Sequence[str],
    *,
    work_id: str,
    shard_rows: int,
    task: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    max_shards: int | None = None,
) -> DataFrame:
    """Run ``task(work rows, shared rows)`` per key, salting the work into shards of bounded size.

    A key's ``shared_df`` rows are replicated to each of its shards, so the caller must bound their
    number. ``max_shards`` caps the replication factor, at the cost of larger shards.
    """
    shard_count = F.least(F.ceil(F.count("*") / shard_rows), F.lit(max_shards))
    shards_per_key = work_df.groupBy(*on).agg(shard_count.cast("int").alias("_shards"))

    def group_by_shard(df: DataFrame, shard_expr: str):
        salted = lookup_join(df, shards_per_key, on).selectExpr(
            *(f"{name} AS {name}" for name in df.columns), f"{shard_expr} AS _shard"
        )
        return salted.repartition(get_parallelism(work_df), *on, "_shard").groupBy(
            *on, "_shard"
        )

    shards = group_by_shard(
        work_df, f"int(pmod(xxhash64({work_id}, 'shard'), _shards))"
    )
    replicas = group_by_shard(shared_df, "explode(sequence(0, _shards - 1))")
    return shards.cogroup(replicas).applyInArrow(task, schema)
