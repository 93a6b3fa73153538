"""Two-pass frequent itemset mining with the SON algorithm (Savasere, Omiecinski and Navathe 1995).

Baskets are partitioned into chunks. A frequent itemset meets the proportional support threshold in
at least one chunk, so the first pass mines each chunk for candidates, and the second counts them
over all baskets.

Neither pass collects all items or all candidates in one place. A chunk that does not fit in a task
is split into equivalence classes, as in ``frequent_itemsets``. The candidates form a trie with the
rare items near the root. Each subtree is a shard that receives only the baskets containing its
first item.
"""

from __future__ import annotations

import logging
import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.kernels.itemsets import count_along_trie
from reelmine.operators.itemsets import frequent_paths_by_chunk
from reelmine.operators.overlap import join_shared_keys
from reelmine.plans.joins import apply_in_shards, lookup_join
from reelmine.plans.ranking import numbered
from reelmine.plans.scratch import materialize, materialize_split, row_count
from reelmine.settings import TASK_ROWS, require_positive

logger = logging.getLogger(__name__)

# Below this local support, nearly every subset of every basket would become a candidate.
_MIN_CHUNK_SUPPORT = 3
# Up to this many candidates, counting over all baskets is cheaper than selecting baskets per shard.
_MAX_UNSHARDED_PATHS = 1_000


def partitioned_itemsets(
    baskets: DataFrame, support: int, chunks: int = 2
) -> DataFrame:
    """Compute the same result as ``frequent_itemsets`` by hash-partitioning baskets into chunks.

    Prefer few chunks: small ones produce false-positive candidates, and large ones are distributed
    across tasks anyway. The chunk count is reduced if the per-chunk support would fall below 3.
    """
    require_positive(support=support, chunks=chunks)
    chunks = max(1, min(chunks, support // _MIN_CHUNK_SUPPORT))
    chunked = materialize(baskets).withColumn(
        "chunk", F.expr(f"pmod(xxhash64(basket), {chunks})")
    )
    candidates = frequent_paths_by_chunk(chunked, math.ceil(support / chunks))
    supports = _count_global_support(chunked, candidates, chunks)
    return supports.where(F.col("support") >= support).select("items", "support")


def candidate_itemsets(
    baskets: DataFrame, support: int, chunks: int = 2, leniency: float = 0.9
) -> DataFrame:
    """Return every candidate as ``items, n_chunks, local_support, support, is_frequent``.

    Baskets are assigned to chunks round-robin, in ascending ID order. An itemset is a candidate in
    a chunk if it reaches ``leniency`` times that chunk's proportional support threshold.
    ``n_chunks`` counts the chunks in which it is a candidate, ``local_support`` is its support in
    those chunks, and ``support`` is its support over all baskets.
    """
    require_positive(support=support, chunks=chunks)
    if not 0 < leniency <= 1:
        raise ValueError(f"leniency must be above 0 and at most 1, got {leniency}")
    baskets = materialize(baskets)
    numbered_baskets = materialize(
        numbered(baskets.select("basket").distinct(), [], ["basket"], "turn")
    )
    assignments = numbered_baskets.selectExpr(
        "basket", f"(turn - 1) % {chunks} AS chunk"
    )
    chunked = materialize(lookup_join(baskets, assignments, "basket"))

    # The first n_larger chunks get one more basket than the rest.
    n_baskets = max(1, row_count(numbered_baskets))
    chunk_size, n_larger = divmod(n_baskets, min(chunks, n_baskets))
    relative_support = Fraction(str(leniency)) * support / n_baskets
    low_threshold, high_threshold = (
        math.ceil(relative_support * n) for n in (chunk_size, chunk_size + 1)
    )
    candidates = frequent_paths_by_chunk(chunked, low_threshold)
    candidates = candidates.where(f"chunk >= {n_larger} OR support >= {high_threshold}")
    supports = _count_global_support(chunked, candidates, chunks)
    return supports.withColumn("is_frequent", F.col("support") >= support)


def _count_global_support(
    baskets: DataFrame, candidates: DataFrame, chunks: int
) -> DataFrame:
    """Run the second pass. Candidates from every chunk are fully counted and need no recount."""
    fully_counted, to_recount = materialize_split(
        candidates.groupBy(F.sort_array("path").alias("items")).agg(
            F.expr("int(count(*)) AS n_chunks"),
            F.expr("sum(support) AS local_support"),
            F.expr("min(path) AS path"),
        ),
        f"n_chunks = {chunks}",
    )
    n_to_recount = row_count(to_recount)
    n_candidates = row_count(fully_counted) + n_to_recount
    logger.info(
        "%d chunks nominate %d sets; %d need a recount",
        chunks,
        n_candidates,
        n_to_recount,
    )
    supports = fully_counted.withColumn("support", F.col("local_support"))
    if n_to_recount:
        supports = supports.unionByName(
            to_recount.join(count_path_support(baskets, to_recount), "path")
        )
    return supports.drop("path")


def count_path_support(baskets: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return ``path, support`` for materialized candidates.

    Each candidate is a distinct ``path`` of items, ideally ordered rarest first. A shard contains
    the paths with the same first item within one range partition (``page``) of the sorted paths,
    so even a very large subtree is split. A small trie is a single shard. Each shard's baskets are
    filtered to its items and split across as many tasks as needed. A path that occurs in no basket
    may be missing from the result.
    """
    task_rows = TASK_ROWS.of(baskets)
    n_paths = row_count(candidates)
    if n_paths <= min(_MAX_UNSHARDED_PATHS, task_rows):
        trie = materialize(candidates.selectExpr("0 AS page", "path"))
        shard_key = ["page"]
        shard_baskets = lookup_join(
            baskets, trie.selectExpr("page", "explode(path) AS item").distinct(), "item"
        )
    else:
        partitioned = candidates.repartitionByRange(
            math.ceil(n_paths / task_rows), "path"
        )
        trie = materialize(
            partitioned.selectExpr("spark_partition_id() page", "path[0] rare", "path")
        )
        shard_key = ["page", "rare"]
        entries = baskets.selectExpr("item AS entity", "basket AS key")
        shard_baskets = join_shared_keys(
            trie.selectExpr(*shard_key, "explode(path) AS other").distinct(), entries
        )
        shard_baskets = shard_baskets.withColumnsRenamed(
            {"other": "item", "key": "basket"}
        )
    partial_counts = apply_in_shards(
        materialize(shard_baskets.select(*shard_key, "item", "basket")),
        trie,
        shard_key,
        work_id="basket",
        shard_rows=task_rows,
        task=count_along_trie,
        schema="path array<long>, support long",
    )
    return partial_counts.groupBy("path").agg(F.sum("support").alias("support"))
