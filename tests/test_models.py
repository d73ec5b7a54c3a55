"""Tests for the ML jobs: holdout accuracy, data leakage, reruns and model persistence."""

import numpy as np
import pandas as pd
import pytest

from lanewatch.jobs import sql
from lanewatch.models import ratings
from tests.support import (
    timestamp_at,
    feed,
    update,
)


@pytest.mark.parametrize("by_joins", [False, True])
def test_fit_duel_ratings_raises_when_not_converged(spark, request, by_joins):
    if by_joins:
        request.getfixturevalue("tiny_tasks")
    kills_df = spark.range(9).selectExpr("'a' AS killer_key", "'b' AS victim_key")
    with pytest.raises(Exception, match="not settled"):
        ratings.fit_duel_ratings(kills_df, max_iterations=1).collect()
