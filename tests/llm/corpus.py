"""Small test corpora and related helpers. All texts are synthetic."""

import random

import numpy as np
from pyspark.sql import functions as F

DOCS_SCHEMA = "doc_id long, text string"

# Output and intermediate column names used by the operators.
_CONFLICTING_COLUMN_NAMES = (
    "row key_id key_hash copy digest keep_id kept size shard slot range rank point fingerprint"
    " component_id first leader copies target epochs seed source_key row_hash col n_words"
    " clean_text block bucket pool piece start length token_ids matches"
).split() + ["odd.name with `marks`"]


def generate_text(seed, n_words, n_distinct=400):
    """Generate sentences of synthetic words, three sentences per line."""
    rng = random.Random(seed)
    syllables = "ka lo mi ter an su vé rich on ül".split()
    words = [
        "".join(syllables[int(digit)] for digit in str(n)) for n in range(n_distinct)
    ]
    separators = {0: ".\n", 10: ". ", 20: ". ", 5: ", "}
    text = "".join(
        rng.choice(words) + separators.get(n % 30, " ") for n in range(1, n_words + 1)
    )
    return text.rstrip(" ,.\n") + "."


def make_edge_case_documents():
    """Return rows with null and extreme IDs; null, empty, blank and long texts; and duplicates."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "One"),
        (5, "Ünï ÇÖDÉ 漢字 😀 no break \x00 nul\x1fend"),
        (None, generate_text(1, 40)),
        (None, None),
        (0, generate_text(2, 35)),
        (-(2**63), generate_text(3, 60)),
        (2**63 - 1, generate_text(4, 30_000)),
        (7, generate_text(5, 50)),
        (7, generate_text(5, 50)),
        (7, generate_text(6, 45)),
        (8, generate_text(5, 50)),
    ]


def with_conflicting_columns(docs):
    """Add columns that collide with the operators' column names, each set to its own name."""
    return docs.select(
        "*", *(F.lit(name).alias(name) for name in _CONFLICTING_COLUMN_NAMES)
    )


def token_ids_to_list(token_ids):
    """Decode a binary ``token_ids`` value into a list of integers."""
    return np.frombuffer(token_ids, "<u4").tolist()


def get_physical_plan(frame):
    """Return the physical plan of a DataFrame without executing it."""
    return frame._jdf.queryExecution().executedPlan().toString()


def runs_python(frame):
    """Return whether any operator in the physical plan runs in a Python worker."""
    return any(
        operator in get_physical_plan(frame)
        for operator in ("EvalPython", "InArrow", "InPandas")
    )
