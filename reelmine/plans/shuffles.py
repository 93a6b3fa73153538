"""Shuffles whose partition count scales with the row count, keeping task sizes bounded."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import chain, pairwise

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmine.kernels.batches import iter_chunks, find_group_starts
from reelmine.settings import SHUFFLE_ROWS, get_parallelism

# With more buckets, each Parquet block would hold too few rows to amortize its metadata.
_MAX_BUCKETS = 2048
# Below this fraction of one task's rows, packing is not worth the Python round trip.
_MIN_SHARE = 0.1
# Above this cardinality, integers are smaller with byte stream split than dictionary encoding.
_DICTIONARY_VALUES = 1024


def spread(df: DataFrame, n_rows: int, keys: Sequence[str]) -> DataFrame:
    """Repartition about ``n_rows`` rows for an aggregation on high-cardinality ``keys``.

    Spark would otherwise partially aggregate each input partition, however large, for no benefit.
    """
    n_tasks = math.ceil(n_rows / SHUFFLE_ROWS.of(df))
    return (
        df.repartition(max(n_tasks, get_parallelism(df)), *keys) if n_tasks > 1 else df
    )


def should_pack_shuffle(df: DataFrame, n_rows: int) -> bool:
    """Return whether ``aggregate_by_key`` uses a packed shuffle for ``n_rows`` rows.

    If it does, all consumers of its result reuse the same shuffle.
    """
    return _MIN_SHARE < n_rows / SHUFFLE_ROWS.of(df) <= _MAX_BUCKETS


def aggregate_by_key(
    df: DataFrame,
    n_rows: int,
    keys: Sequence[str],
    partition_expr: Column | None = None,
    products: Mapping[str, tuple[str, str]] | None = None,
    **aggregations: str,
) -> DataFrame:
    """Group about ``n_rows`` rows by ``keys`` and compute the 'sum' or 'max' of each named column.

    Spark shuffles eight bytes per value before compression. For large inputs, tasks therefore
    pre-aggregate in chunks and send each bucket's rows as a single Parquet-encoded block.

    Two hints reduce the block size without affecting the result. Rows with the same
    ``partition_expr``, which must be a function of the keys, are colocated so that their common
    values are sent once. ``products`` names the columns that usually equal the product of two
    others.
    """
    keys, dtypes = list(keys), dict(df.dtypes)
    native_df = df.groupBy(*keys).agg(aggregations)
    native_df = native_df.selectExpr(
        *keys, *(f"`{func}({name})` AS {name}" for name, func in aggregations.items())
    )
    if not should_pack_shuffle(df, n_rows):
        return native_df
    products = {
        name: factors
        for name, factors in (products or {}).items()
        if all(dtypes.get(column) == "double" for column in (name, *factors))
    }

    def aggregate(table: pa.Table, *extra_keys: str) -> pa.Table:
        aggregated = table.group_by([*extra_keys, *keys], use_threads=False).aggregate(
            list(aggregations.items())
        )
        value_columns = {
            name: aggregated[f"{name}_{func}"] for name, func in aggregations.items()
        }
        return pa.table(
            {name: aggregated[name] for name in [*extra_keys, *keys]} | value_columns
        )

    def map_chunk(chunk: pa.Table) -> pa.Table:
        partials = aggregate(chunk, "bucket").sort_by(
            [("bucket", "ascending"), (keys[0], "ascending")]
        )
        return _xor_with_products(partials, products, pa.int64())

    def reduce_blocks(blocks: Iterator[pa.Table]) -> pa.Table:
        return aggregate(
            _xor_with_products(pa.concat_tables(blocks), products, pa.float64())
        )

    partition_cols = keys if partition_expr is None else [partition_expr]
    return _packed_shuffle(
        df.select(*keys, *aggregations),
        n_rows,
        partition_cols,
        map_chunk,
        reduce_blocks,
        native_df.schema,
    )


def prefilter_top_n(
    df: DataFrame, n_rows: int, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return a superset of the top ``n`` rows by descending ``order_by`` for each non-null key.

    ``n_rows`` is an upper bound on the result size. If it warrants a packed shuffle, the remaining
    rows are pruned during that shuffle.
    """
    if not should_pack_shuffle(df, n_rows):
        return df
    rows_per_task = SHUFFLE_ROWS.of(df)

    def take_top_n(table: pa.Table, *extra_keys: str) -> pa.Table:
        sort_keys = [(name, "descending") for name in (*extra_keys, *keys, *order_by)]
        table = table.combine_chunks().sort_by(sort_keys, null_placement="at_start")
        if len(table) <= n:
            return table
        key_differs = (pc.not_equal(table[key][n:], table[key][:-n]) for key in keys)
        return pa.concat_tables(
            [table[:n], table[n:].filter(reduce(pc.or_, key_differs))]
        )

    def reduce_blocks(blocks: Iterator[pa.Table]) -> pa.Table:
        buffered, n_new_rows = [], 0
        for block in blocks:
            buffered.append(block)
            if (n_new_rows := n_new_rows + len(block)) > rows_per_task:
                buffered = [take_top_n(pa.concat_tables(buffered))]
                n_new_rows = 0
        return take_top_n(pa.concat_tables(buffered))

    return _packed_shuffle(
        df,
        n_rows,
        keys,
        lambda chunk: take_top_n(chunk, "bucket"),
        reduce_blocks,
        df.schema,
    )


def _xor_with_products(
    table: pa.Table, products: Mapping[str, tuple[str, str]], output_type: pa.DataType
) -> pa.Table:
    """XOR each ``products`` column with the product of its factors. A second call restores it."""
    for name, factors in products.items():
        product = pc.multiply(*(table[factor] for factor in factors)).fill_null(0.0)
        # NaN bit patterns may differ between machines.
        product = pc.if_else(pc.is_nan(product), 0.0, product)
        operands = (
            column.combine_chunks().view(pa.int64())
            for column in (table[name], product)
        )
        column_index = table.column_names.index(name)
        table = table.set_column(
            column_index, name, pc.bit_wise_xor(*operands).view(output_type)
        )
    return table


def _packed_shuffle(
    df: DataFrame,
    n_rows: int,
    partition_cols: Sequence[Column | str],
    map_chunk: Callable[[pa.Table], pa.Table],
    reduce_blocks: Callable[[Iterator[pa.Table]], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply ``map_chunk``, shuffle its output as Parquet blocks, then apply ``reduce_blocks``.

    ``map_chunk`` must return its rows sorted by ``bucket``.
    """
    rows_per_task = SHUFFLE_ROWS.of(df)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_buckets = min(max(math.ceil(n_rows / rows_per_task), n_cores), _MAX_BUCKETS)
    bigint_cols = [name for name, dtype in df.dtypes if dtype == "bigint"]

    def serialize_block(table: pa.Table, high_cardinality_cols: list[str]) -> bytes:
        sink = pa.BufferOutputStream()
        pq.write_table(
            table,
            sink,
            compression="zstd",
            use_dictionary=[
                name for name in table.column_names if name not in high_cardinality_cols
            ],
            column_encoding=dict.fromkeys(high_cardinality_cols, "BYTE_STREAM_SPLIT"),
            write_statistics=False,
            store_schema=False,
        )
        return sink.getvalue().to_pybytes()

    def map_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in map(map_chunk, iter_chunks(batches, math.ceil(rows_per_task / 2))):
            starts, payload = find_group_starts(chunk, "bucket"), chunk.drop_columns(
                "bucket"
            )
            high_cardinality_cols = [
                name
                for name in bigint_cols
                if len(chunk[name].unique()) > _DICTIONARY_VALUES
            ]
            blocks = [
                serialize_block(payload[start:end], high_cardinality_cols)
                for start, end in pairwise([*starts, len(chunk)])
            ]
            yield pa.record_batch(
                {"bucket": chunk["bucket"].to_numpy()[starts], "parcel": blocks}
            )

    def unpack_and_reduce(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            pq.ParquetFile(pa.BufferReader(serialized.as_buffer())).read(
                use_threads=False
            )
            for batch in batches
            for serialized in batch["parcel"]
        )
        if (first := next(blocks, None)) is not None:
            yield from reduce_blocks(chain([first], blocks)).to_batches(1 << 15)

    bucket = (
        F.pmod(F.xxhash64(*partition_cols), F.lit(n_buckets))
        .cast("int")
        .alias("bucket")
    )
    return (
        df.select(bucket, "*")
        .mapInArrow(map_and_pack, "bucket int, parcel binary")
        .repartitionById(n_buckets, "bucket")
        .mapInArrow(unpack_and_reduce, schema.toNullable())
    )
