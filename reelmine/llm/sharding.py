"""Size-balanced sharding by sampled range partitioning, using only native Spark expressions.

A size-weighted sample of the keys provides quantile boundaries (splitters) that divide the key
space into several ranges per shard. Exact range sizes are then computed, and oversized ranges are
resampled and split again. A shard consists of consecutive ranges, and each task processes a single
range rather than a whole shard.

The driver holds only the splitters and per-range totals. Their number scales with the shard count,
the parallelism and, up to a limit, the total data size.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
)

from reelmine.llm.columns import let, text_or_empty
from reelmine.plans.scratch import materialize_with_metrics, scratch_scope
from reelmine.settings import get_parallelism, require_positive
from reelmine.sources import files

_RANGES_PER_SHARD = 4
# Target maximum range size, and a cap on the number of ranges created to meet that target.
_RANGE_SIZE = 128 << 20
_MAX_RANGES_BY_SIZE = 100_000
_SAMPLES_PER_PART = 32
_PARTS_AT_A_BORDER = 8
_EXACT_JSON = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class _Range:
    """Statistics for the rows between two consecutive splitters."""

    size: int = 0
    n_rows: int = 0
    has_one_key: bool = False


def text_key(seed: int = 0) -> Column:
    """Return the default sharding key, a hash of the text."""
    return F.xxhash64(F.lit(seed), text_or_empty())


def text_size() -> Column:
    """Return the default row size, the text's length in UTF-8 bytes plus one."""
    return F.octet_length(text_or_empty()) + 1


def shard_documents(
    docs: DataFrame,
    n_shards: int,
    *,
    key: Column | None = None,
    size: Column | None = None,
    tolerance: float = 0.01,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` (consecutive index within the shard) to every row.

    Shards and slots are ordered by ``key`` and then ``doc_id``, nulls first. The default key is a
    hash of the text, which shuffles the corpus and co-locates identical texts. The default size is
    the text's length in UTF-8 bytes plus one. Null text counts as empty, and the minimum size is 1.

    Each shard boundary is within ``tolerance`` times the shard size, or half a row, of its ideal
    position. Rows sharing a key are split only to meet that bound or to avoid an oversized task.
    Rows with the same key and id are never split and get adjacent slots.
    """
    require_positive(n_shards=n_shards, tolerance=tolerance)
    key = text_key(seed) if key is None else key
    size = text_size() if size is None else size
    keyed_df = docs.select(
        F.struct("*").alias("row"),
        _sort_key(key, 0, F.col("doc_id")).alias("point"),
        F.greatest(size.cast("long"), F.lit(1)).alias("size"),
    )
    with scratch_scope(docs.sparkSession):
        splitters, ranges = _choose_ranges(
            keyed_df.drop("row"), n_shards, tolerance, seed
        )

    shards, first_slots = _assign_ranges_to_shards(ranges, n_shards)
    rank = F.row_number().over(Window.partitionBy("range").orderBy("point", "size"))
    output_row = (
        F.col("row")
        .withField("size", F.col("size"))
        .withField("shard", _lookup_by_range(shards, IntegerType()))
        .withField(
            "slot", _lookup_by_range(first_slots, LongType()) + F.col("rank") - 1
        )
    )
    return (
        _with_range_index(keyed_df, splitters)
        .repartitionById(len(ranges), "range")
        .withColumn("rank", rank)
        .select(output_row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the output of ``shard_documents`` as Parquet, partitioned into ``shard=N`` directories.

    Reading a shard's files in filename order yields its rows in slot order.
    """
    files.require_absent(sharded_df.sparkSession, output_dir)
    sharded_df.sortWithinPartitions("shard", "slot").write.parquet(
        output_dir, partitionBy="shard"
    )


def _sort_key(key: Column, side: int, doc_id: Column) -> Column:
    """Build a composite sort key. Sides -1 and 1 sort just before and after all rows of ``key``."""
    return F.struct(
        key.alias("key"), F.lit(side).alias("side"), doc_id.cast("long").alias("id")
    )


def _array_literal(values: Iterable[object], kind: DataType) -> Column:
    """Build a constant array, encoded as JSON so it reaches the JVM in one call at any length."""
    return F.from_json(F.lit(f"[{','.join(map(str, values))}]"), ArrayType(kind))


def _lookup_by_range(values: Iterable[object], kind: DataType) -> Column:
    return _array_literal(values, kind)[F.col("range")]


def _with_range_index(df: DataFrame, splitters: list[str]) -> DataFrame:
    """Add ``range``, the number of splitters at or before each ``point``, using binary search."""
    bounds = _array_literal(splitters, df.schema["point"].dataType)
    steps = F.lit([1 << bit for bit in range(len(splitters).bit_length(), -1, -1)])

    def binary_search(point: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return F.when(
                F.get(bounds, index + step - 1) <= point, index + step
            ).otherwise(index)

        return F.aggregate(steps, F.lit(0), advance)

    return df.withColumn("range", let(F.col("point"), binary_search))


def _choose_ranges(
    points: DataFrame, n_shards: int, tolerance: float, seed: int
) -> tuple[list[str], list[_Range]]:
    """Split oversized ranges until convergence; return sorted JSON splitters and range stats."""
    points, metrics = materialize_with_metrics(points, total="coalesce(sum(size), 0)")
    n_ranges_by_size = min(metrics.total // _RANGE_SIZE, _MAX_RANGES_BY_SIZE)
    n_ranges = max(
        _RANGES_PER_SHARD * n_shards, get_parallelism(points), n_ranges_by_size
    )
    splitters: list[str] = []
    for iteration in count():
        indexed_df = _with_range_index(points, splitters)
        ranges = _compute_range_stats(indexed_df, len(splitters) + 1)
        split_counts = _compute_split_counts(ranges, n_shards, n_ranges, tolerance)
        if not any(split_counts):
            break
        quantiles = _sample_quantiles(
            indexed_df, ranges, split_counts, F.lit([seed, iteration])
        )
        candidates = _with_range_index(quantiles, splitters).orderBy("point")
        existing, new_splitters = set(splitters), defaultdict(list)
        for index, splitter in candidates.select(
            "range", F.to_json("point", _EXACT_JSON)
        ).collect():
            if splitter not in existing:
                new_splitters[index].append(splitter)
        if not new_splitters:
            break
        upper_bounds = [[splitter] for splitter in splitters] + [[]]
        splitters = [
            s
            for index, bound in enumerate(upper_bounds)
            for s in new_splitters[index] + bound
        ]
    return splitters, ranges


def _compute_range_stats(indexed_df: DataFrame, n_ranges: int) -> list[_Range]:
    has_one_key = (
        "min(point.key) <=> max(point.key) AND count(point.key) IN (0, count(*))"
    )
    stats_df = indexed_df.groupBy("range").agg(
        F.sum("size"), F.count("*"), F.expr(has_one_key)
    )
    stats_by_range = {index: _Range(*stats) for index, *stats in stats_df.collect()}
    return [stats_by_range.get(index, _Range()) for index in range(n_ranges)]


def _compute_split_counts(
    ranges: list[_Range], n_shards: int, n_ranges: int, tolerance: float
) -> list[int]:
    """Return the number of parts to split each range into, or 0 to leave it unchanged.

    A range is split if it exceeds twice the target size, or extends more than ``tolerance`` on both
    sides of a shard boundary.
    """
    total_size = sum(r.size for r in ranges)

    def get_split_count(stats: _Range, end: int) -> int:
        if stats.n_rows < 2:
            return 0
        n_parts = math.ceil(stats.size * n_ranges / total_size)
        next_boundary = (
            math.floor((end - stats.size) * n_shards / total_size + tolerance) + 1
        )
        if next_boundary < end * n_shards / total_size - tolerance:
            return max(n_parts, _PARTS_AT_A_BORDER)
        return n_parts if n_parts > 2 else 0

    return list(map(get_split_count, ranges, accumulate(r.size for r in ranges)))


def _sample_quantiles(
    indexed_df: DataFrame, ranges: list[_Range], split_counts: list[int], salt: Column
) -> DataFrame:
    """Sample points that split each range into roughly the requested number of equal-sized parts.

    Each row is sampled with probability ``size / step``, where ``step`` is the range's sampling
    interval, and is given a weight of at least one step. Ranges are split between keys unless they
    contain a single key. A hot key that fills a whole part is isolated in its own range, so that
    the next iteration can split within it.
    """
    steps = [
        r.size / (n * _SAMPLES_PER_PART) if n else "null"
        for r, n in zip(ranges, split_counts)
    ]
    has_one_key = _lookup_by_range(
        (str(r.has_one_key).lower() for r in ranges), BooleanType()
    )
    uniform = F.pmod(F.xxhash64(salt, "point"), F.lit(1 << 40)) / (1 << 40)
    key, null_id = F.col("point.key"), F.lit(None)
    sample_df = (
        indexed_df.withColumn("step", _lookup_by_range(steps, DoubleType()))
        .where(uniform * F.col("step") < F.col("size"))
        .withColumn(
            "point",
            F.when(has_one_key, F.col("point")).otherwise(_sort_key(key, -1, null_id)),
        )
        .groupBy("range", "point")
        .agg(F.expr("sum(greatest(size, ceil(step))) AS weight"))
    )
    range_window = Window.partitionBy("range")
    part_size = F.sum("weight").over(range_window) / _lookup_by_range(
        split_counts, IntegerType()
    )
    cumulative_df = sample_df.withColumns(
        {
            "reach": F.sum("weight").over(range_window.orderBy("point")) / part_size,
            "width": F.col("weight") / part_size,
        }
    )
    hot_key_end = F.when(
        (F.col("width") >= 1) & ~has_one_key, _sort_key(key, 1, null_id)
    )
    return cumulative_df.where("floor(reach) > floor(reach - width)").select(
        F.explode(F.array_compact(F.array("point", hot_key_end))).alias("point")
    )


def _assign_ranges_to_shards(
    ranges: list[_Range], n_shards: int
) -> tuple[list[int], list[int]]:
    """Return, for each range, the shard containing its midpoint and the slot of its first row."""
    total_size = max(sum(r.size for r in ranges), 1)
    shards = []
    first_slots = []
    rows_per_shard = [0] * n_shards
    for stats, end in zip(ranges, accumulate(r.size for r in ranges)):
        shard = min((2 * end - stats.size) * n_shards // (2 * total_size), n_shards - 1)
        shards.append(shard)
        first_slots.append(rows_per_shard[shard])
        rows_per_shard[shard] += stats.n_rows
    return shards, first_slots
