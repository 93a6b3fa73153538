"""Jobs that mine frequent itemsets of movies or users and write one line per itemset size."""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

from reelmine.jobs.common import FileOptions, Input, JobResult, JobRun, TextInput
from reelmine.operators.baskets import build_baskets
from reelmine.operators.itemsets import flatten_itemsets, frequent_itemsets
from reelmine.operators.partitioned_mining import (
    candidate_itemsets,
    partitioned_itemsets,
)
from reelmine.operators.ratings import cohort_ratings
from reelmine.plans.scratch import materialize, materialize_with_metrics, row_count
from reelmine.sources import files, formats
from reelmine.sources.reports import write_itemsets
from reelmine.sources.tables import SCHEMAS

#: Maps each case to its gender filter and the entity that baskets are grouped by.
CASES = {1: ("M", "user"), 2: ("F", "movie")}


def cohort_sets(
    spark: SparkSession,
    case: int,
    ratings: TextInput,
    users: TextInput,
    support: int,
    output_folder: str,
    options: FileOptions = FileOptions(),
) -> JobResult:
    """Mine frequent itemsets of movies by male user (case 1) or of female users by movie (case 2).

    Singletons must appear in more than ``support`` baskets, and larger itemsets in at least that
    many. The output is written to ``frequent_sets.case<case>_<support>.txt`` in the output folder.
    """
    if case not in CASES:
        raise ValueError(f"case must be one of {sorted(CASES)}, got {case!r}")
    gender, baskets_by = CASES[case]
    output = f"{output_folder}/frequent_sets.case{case}_{support}.txt"
    run = JobRun(spark, options, output)
    parsed_ratings, parsed_users = run.read(
        Input("ratings", ratings, formats.PAIRS_DAT),
        Input("users", users, formats.USERS_DAT),
    )
    baskets = build_baskets(
        cohort_ratings(parsed_ratings.rows, parsed_users.rows, gender), baskets_by
    )
    itemsets = materialize(frequent_itemsets(baskets, support, strict_singletons=True))
    write_itemsets(itemsets, output, single_file=options.single_file)
    return run.finish(itemsets, n_sets=row_count(itemsets))


def basket_sets(
    spark: SparkSession,
    pairs: TextInput,
    baskets_by: str,
    support: int,
    output: str,
    max_percent: float = 0.0,
    options: FileOptions = FileOptions(),
) -> JobResult:
    """Mine frequent itemsets from a headerless ``user,movie`` file, grouped by 'user' or 'movie'.

    If ``max_percent`` is set, the minimum support is capped at that percentage of the baskets,
    rounded up, so the same setting also works for small files. A blank line follows each itemset
    size in the output.
    """
    run = JobRun(spark, options, output)
    [parsed] = run.read(Input("pairs", pairs, formats.BASKETS_CSV))
    baskets = materialize(build_baskets(parsed.rows, baskets_by))
    if max_percent:
        n_baskets = baskets.select("basket").distinct().count()
        support = max(1, min(support, math.ceil(n_baskets * max_percent / 100)))
    itemsets = materialize(partitioned_itemsets(baskets, support))
    write_itemsets(itemsets, output, blank_lines=True, single_file=options.single_file)
    return run.finish(itemsets, support=support, n_sets=row_count(itemsets))


def partitioned_sets(
    spark: SparkSession,
    ratings: str,
    support: int,
    output: str,
    chunks: int = 2,
    single_file: bool = False,
) -> JobResult:
    """Mine frequent movie itemsets from a Parquet rating log in two passes over chunks of users.

    A blank line follows each itemset size in the output. The result contains every first-pass
    candidate. The report counts those rejected by the second pass, which indicates whether there
    are too many chunks.
    """
    files.require_absent(spark, output)
    baskets = build_baskets(
        spark.read.schema(SCHEMAS["ratings"]).parquet(ratings), "user"
    )
    candidates, metrics = materialize_with_metrics(
        candidate_itemsets(baskets, support, chunks), n_sets="count_if(is_frequent)"
    )
    frequent_df = candidates.where("is_frequent").select("items", "support")
    write_itemsets(frequent_df, output, blank_lines=True, single_file=single_file)
    report = {
        "outputs": [output],
        "n_sets": metrics.n_sets,
        "n_rejected": metrics[0] - metrics.n_sets,
    }
    return JobResult(flatten_itemsets(candidates, "movie_ids"), report)
