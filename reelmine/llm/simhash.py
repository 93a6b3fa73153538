"""Near-duplicate detection with SimHash, using Golay-code fuzzy keys for candidate generation.

The search is exact: any two fingerprints within the maximum Hamming distance share a key (see
``golay``), and every candidate pair is verified. Fingerprints are deduplicated before the search.

Rows are shuffled by a key prefix (the ``route`` column) that omits the last segment, which each
task then appends locally. This produces the same candidates while shuffling a fifth as many rows
as full keys would.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelmine.kernels.batches import iter_chunks
from reelmine.llm import golay
from reelmine.llm.columns import filter_by_row_keys, row_key, text_or_empty
from reelmine.llm.hamming import find_spanning_edges
from reelmine.operators.components import connected_components
from reelmine.plans.joins import lookup_join
from reelmine.plans.scratch import materialize
from reelmine.settings import IntSetting, get_parallelism, require_positive

#: Maximum number of fingerprint rows a task joins at once. Larger routes are joined in tiles.
ROUTE_ROWS = IntSetting("spark.reelmine.simhashRouteRows", 100_000)

_HASHES_PER_STEP = 1 << 16
_TABLE_BITS = 4


def simhash(text: bytes, shingle_words: int = 4, seed: int = 42) -> int:
    """Compute the SimHash fingerprint of a UTF-8 text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, including duplicate
    shingles. The text is ASCII-lowercased and split on ASCII whitespace, and each shingle's words
    are joined with a space. A text with fewer than ``shingle_words`` words forms a single shingle,
    and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(seed))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(block := np.fromiter(islice(hashes, _HASHES_PER_STEP), "<u8")):
        bit_counts += (
            np.unpackbits(block.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(block)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, seed: int = 42
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id, fingerprint, component_id`` for every row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. Null texts and texts with no words have
    fingerprint 0, which is matched like any other. ``component_id`` is null only if every id in the
    group is null. Duplicate rows are preserved, and other columns are ignored.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words, seed)
    representatives = _find_group_representatives(fingerprints, max_distance)
    components = representatives.selectExpr(
        "fingerprint", "leader.doc_id AS component_id"
    )
    return lookup_join(
        fingerprints.select("doc_id", "fingerprint"), components, "fingerprint"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, seed: int = 42
) -> DataFrame:
    """Keep the full row with the smallest id in each group from ``find_near_duplicate_groups``."""
    fingerprints = _compute_fingerprints(docs, shingle_words, seed)
    representatives = _find_group_representatives(fingerprints, max_distance)
    return filter_by_row_keys(
        docs, fingerprints, representatives.where("first = leader").select("leader.*")
    )


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``src, dst`` edges between distinct ``fingerprint`` values within ``max_distance``.

    The edges yield the same connected components as the full set of matching pairs.

    Rows are range-partitioned, so even a heavily skewed route is spread across tasks. The first
    pass joins routes that are fully contained in a chunk. The first and last route of each chunk
    may continue in other chunks, so they are joined in a second pass, in tiles of bounded size.
    """
    tables = golay.get_table_specs(max_distance)
    max_rows = ROUTE_ROWS.of(fingerprints)

    def assign_routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for table_id, table in enumerate(tables):
                keys, replicated = golay.extend_keys(
                    np.zeros_like(values), values, table[:-1]
                )
                yield pa.record_batch(
                    {"route": keys << _TABLE_BITS | table_id, "src": replicated}
                )

    def find_edges(rows: pa.Table) -> pa.Table:
        routes = rows["route"].to_numpy()
        values = rows["src"].to_numpy()
        edges = []
        for table_id, table in enumerate(tables):
            in_table = routes % (1 << _TABLE_BITS) == table_id
            keyed = golay.extend_keys(routes[in_table], values[in_table], table[-1:])
            edges.append(find_spanning_edges(*keyed, max_distance))
        return pa.concat_tables(edges)

    def join_complete_routes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, max_rows):
            routes = chunk["route"].to_numpy()
            is_boundary = (routes == routes[0]) | (routes == routes[-1])
            outputs = [
                chunk.filter(is_boundary),
                find_edges(chunk.filter(~is_boundary)),
            ]
            yield from pa.concat_tables(outputs, promote_options="default").to_batches()

    first_pass = materialize(
        fingerprints.select("fingerprint")
        .repartition(get_parallelism(fingerprints), "fingerprint")
        .mapInArrow(assign_routes, "route long, src long")
        .repartitionByRange("route", "src")
        .sortWithinPartitions("route")
        .mapInArrow(join_complete_routes, "route long, src long, dst long")
    )
    tiles = _replicate_to_tiles(
        first_pass.where("route IS NOT NULL").drop("dst"), max(1, max_rows // 2)
    )
    tile_edges = tiles.groupBy("route", "low", "high").applyInArrow(
        find_edges, "src long, dst long"
    )
    return (
        first_pass.where("route IS NULL")
        .drop("route")
        .unionByName(tile_edges)
        .distinct()
    )


def _replicate_to_tiles(df: DataFrame, block_rows: int) -> DataFrame:
    """Hash each route's rows into blocks and replicate them so every block pair shares a tile."""
    block_counts = df.groupBy("route").agg(
        F.expr(f"ceil(count(*) / {block_rows}) AS n_blocks")
    )
    return (
        lookup_join(df, block_counts, "route")
        .selectExpr("*", "pmod(xxhash64(src), n_blocks) AS own")
        .selectExpr("*", "explode(sequence(0, n_blocks - 1)) AS other")
        .selectExpr(
            "route", "src", "least(own, other) AS low", "greatest(own, other) AS high"
        )
        .repartition(get_parallelism(df), "route", "low", "high")
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int, seed: int) -> DataFrame:
    require_positive(shingle_words=shingle_words)

    def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                simhash(text.as_py(), shingle_words, seed) for text in batch["text"]
            ]
            keys = batch.drop_columns("text")
            yield keys.append_column("fingerprint", pa.array(fingerprints, pa.int64()))

    text = text_or_empty().cast("binary").alias("text")
    texts = docs.select(F.col("doc_id").cast("long"), *row_key(), text)
    schema = "doc_id long, key_id long, key_hash long, fingerprint long"
    return materialize(texts.mapInArrow(add_fingerprints, schema))


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``first`` row and its group's representative.

    The representative, ``leader``, is the group's first row by ``doc_id``, nulls last.
    """
    first_row = F.expr(
        "min(struct(isnull(doc_id) AS no_id, doc_id, key_id, key_hash)) AS first"
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(first_row)
    )
    edges = find_near_duplicate_edges(distinct_fingerprints, max_distance)
    vertices = distinct_fingerprints.withColumnRenamed("fingerprint", "vertex")
    components = materialize(connected_components(edges, vertices))
    representatives = components.groupBy("component_id").agg(
        F.expr("min(first) AS leader")
    )
    return lookup_join(components, representatives, "component_id").selectExpr(
        "vertex AS fingerprint", "first", "leader"
    )
