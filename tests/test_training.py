"""Tests for recommender model training, persistence and selection."""

import math

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.ml.recommendation import ALS
from pyspark.mllib import recommendation as rdd_api

from tastemill.errors import MissingInputError
from tastemill.operators.factors import FactorModel, ALSParams
from tastemill.sources.tables import SCHEMAS
from tests.comparing import collect_sorted_tuples

RATINGS = "user_idx bigint, song_idx bigint, plays bigint"
PLAYS = np.random.default_rng(3).integers(0, 4, (30, 12))
PLAYS[:, 0], PLAYS[5], PLAYS[:, 7] = 2, 0, 0


def vectors(factors_df):
    return np.array([features for _, features in collect_sorted_tuples(factors_df)])


def make_ratings_df(table, offset=0):
    return table(
        ((user + offset, song, count) for (user, song), count in np.ndenumerate(PLAYS)),
        RATINGS,
    )


def test_save_and_load_preserves_factors_and_params(spark, table, tmp_path):
    with pytest.raises(MissingInputError, match="no saved model"):
        FactorModel.load(spark, str(tmp_path))
    users_df = table([(2**40, [0.1])], SCHEMAS["user_factors"])
    songs_df = table([(1, [1 / 3])], SCHEMAS["song_factors"])
    FactorModel(users_df, songs_df, 1, ALSParams(1, alpha=10.0)).save(str(tmp_path))
    loaded_model = FactorModel.load(spark, str(tmp_path))
    assert (
        collect_sorted_tuples(loaded_model.users),
        collect_sorted_tuples(loaded_model.songs),
    ) == (collect_sorted_tuples(users_df), collect_sorted_tuples(songs_df))
    assert loaded_model.setting == ALSParams(1, alpha=10.0)


def test_loaded_mllib_models_match_original_predictions(spark, table, tmp_path):
    ratings_df = table([(1, 1, 3), (1, 2, 1), (2, 2, 4), (3, 1, 2)], RATINGS).coalesce(
        1
    )
    ml_model = ALS(
        userCol="user_idx", itemCol="song_idx", ratingCol="plays", rank=2, maxIter=1
    ).fit(ratings_df)
    ml_model.save(f"{tmp_path}/newer")
    rdd_model = rdd_api.ALS.trainImplicit(
        ratings_df.rdd.map(tuple), rank=3, iterations=1, blocks=1
    )
    rdd_model.save(spark.sparkContext, f"{tmp_path}/older")

    expected = {
        "newer": [
            row[-1] for row in collect_sorted_tuples(ml_model.transform(ratings_df))
        ],
        "older": [
            rdd_model.predict(user, song)
            for user, song, _ in collect_sorted_tuples(ratings_df)
        ],
    }
    for name, scores in expected.items():
        scored_df = FactorModel.load(spark, f"{tmp_path}/{name}").score(ratings_df)
        assert_allclose(
            [row[-1] for row in collect_sorted_tuples(scored_df)], scores, rtol=1e-5
        )
