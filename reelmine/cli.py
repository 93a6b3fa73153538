"""Run a job from the command line and print its report as JSON."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
import tempfile
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass
from typing import get_type_hints

from reelmine.jobs import (
    clustering,
    graphs,
    itemsets,
    loading,
    means,
    models,
    predictions,
    tables,
    tracking,
)
from reelmine.jobs.common import JobResult
from reelmine.operators.paths import SPLITS
from reelmine.operators.similarity import MEASURES
from reelmine.plans.scratch import set_local_folder
from reelmine.queries.catalog import all_queries
from reelmine.session import get_session

Job = Callable[..., JobResult]

COMMANDS: dict[str, Job] = {
    "load-ratings": loading.load_ratings,
    "load-users": loading.load_users,
    "load-movies": loading.load_movies,
    "load-ratings-and-tests": loading.load_ratings_and_tests,
    "load-points": loading.load_points,
    "movie-means": means.movie_means,
    "genres-means": means.genres_means,
    "cohort-sets": itemsets.cohort_sets,
    "basket-sets": itemsets.basket_sets,
    "partitioned-sets": itemsets.partitioned_sets,
    "predict-factors": predictions.factor_predictions,
    "predict-user-based": predictions.user_based_predictions,
    "predict-item-based": predictions.item_based_predictions,
    "train-factors": models.train_model,
    "train-best-factors": models.train_best_model,
    "fold-in-users": models.fold_in,
    "refresh-factors": models.refresh_model,
    "score-factors": models.score_pairs,
    "cluster-points": clustering.point_clusters,
    "train-clusters": clustering.train_clusters,
    "classify-points": clustering.classify_points,
    "betweenness": graphs.betweenness,
    "communities": graphs.communities,
    "betweenness-and-communities": graphs.betweenness_and_communities,
    "communities-at": models.communities_at,
    "track-communities": tracking.track_communities,
    "query": tables.run_query,
    "follow": tables.follow_inbox,
}

_CHOICES = {
    "baskets_by": ["user", "movie"],
    "case": sorted(itemsets.CASES),
    "measure": list(MEASURES),
    "query": sorted(all_queries()),
    "split": list(SPLITS),
    "stream": list(tables.STREAMS),
}

_HELP = {
    "approximate": "pre-cluster the points, which is quicker but not exact",
    "chunks": "number of chunks into which the users are dealt",
    "dimensions": "numbers on each line before the label",
    "encoding": "character set of the inputs",
    "every": "iterations between two checkups on the held-out pairs",
    "interval": "time between batches, such as '1 minute'",
    "iterations": "passes of alternating least squares",
    "k": "number of clusters",
    "max_percent": "lower the support to this share of the baskets; 0 never does",
    "min_common": "movies that two users must share to be linked",
    "n_neighbors": "nearest movies kept for each movie",
    "patience": "checkups in a row without a new best that end training",
    "rank": "factors per user and per movie",
    "regularisation": "penalty on the factors, per rating",
    "seed": "seed of the starting factors",
    "single_file": "write one plain file instead of a folder of parts",
    "strict": "fail on a malformed line instead of skipping it",
    "support": "number of baskets that makes a set frequent",
    "tables": "folder of <name>.parquet tables",
    "threshold": "edges with at least this betweenness are removed",
}


def _add_argument(
    parser: argparse.ArgumentParser, name: str, arg_type: type, default: object
) -> None:
    choices = _CHOICES.get(name)
    help_text = (
        f"one of {', '.join(map(str, choices))}" if choices else _HELP.get(name, "path")
    )
    flag = "--" + name.replace("_", "-")
    if default is inspect.Parameter.empty:
        parser.add_argument(
            name, type=arg_type, choices=choices, metavar=name, help=help_text
        )
    elif arg_type is bool:
        parser.add_argument(flag, action="store_true", help=help_text)
    else:
        help_text += " (default: %(default)r)"
        parser.add_argument(
            flag, type=arg_type, default=default, choices=choices, help=help_text
        )


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add required parameters as positionals, and optional ones and settings fields as options."""
    hints = get_type_hints(job)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        if is_dataclass(parameter.default):
            for field in fields(parameter.default):
                _add_argument(parser, field.name, type(field.default), field.default)
        else:
            arg_type = (
                hints[parameter.name]
                if hints[parameter.name] in (int, float, bool)
                else str
            )
            _add_argument(parser, parameter.name, arg_type, parameter.default)


def _build_settings_objects(job: Job, arguments: dict[str, object]) -> None:
    """Group flat CLI options into their settings dataclasses, such as ``FileOptions``, in place."""
    for parameter in inspect.signature(job).parameters.values():
        if is_dataclass(parameter.default):
            values = {
                field.name: arguments.pop(field.name)
                for field in fields(parameter.default)
            }
            arguments[parameter.name] = type(parameter.default)(**values)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, derived from its docstring and signature."""
    parser = argparse.ArgumentParser(prog="reelmine", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _add_job_arguments(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected job and return the exit code.

    The code is 0 on success, and 1 for an existing output, invalid value or strict-mode failure.
    """
    arguments = vars(build_parser().parse_args(argv))
    name = arguments.pop("command")
    job = COMMANDS[name]
    set_local_folder(tempfile.gettempdir())
    try:
        _build_settings_objects(job, arguments)
        result = job(get_session(f"reelmine {name}"), **arguments)
    except (FileExistsError, ValueError) as error:
        print(f"reelmine: {error}", file=sys.stderr)
        return 1
    print(json.dumps(result.report, indent=2))
    return 0
