"""Check learning curves and early stopping against a reference training loop."""

import json

import duckdb
import numpy as np
import pytest
from reelmine.operators.factor_validation import train_with_early_stopping
from reelmine.operators.ratings import Holdout
from tests.helpers import make_ratings_df


@pytest.mark.parametrize("name", ["every", "patience"])
def test_rejects_zero_evaluation_interval_or_patience(spark, name):
    empty_df = make_ratings_df(spark, {})
    with pytest.raises(ValueError, match=name):
        train_with_early_stopping(Holdout(empty_df, empty_df), **{name: 0})
