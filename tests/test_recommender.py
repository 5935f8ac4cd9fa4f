"""Tests for ALS models and top-k recommendations, using NumPy references and holdout error."""

import re
from collections import Counter, defaultdict
from itertools import product
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS

from emberline.operators.als import PARAM_GRID, FactorModel, RatingMatrix
from emberline.operators.frames import create_small_dataframe
from emberline.operators.recommend import top_movies
from emberline.plans.movies import REFRESH_CUTOFF
from emberline.plans.movies_sql import (
    INGEST_MOVIES,
    INGEST_RATINGS,
    MOVIE_CATALOGUE_UPSERT,
)
from emberline.workspace import materialize
from tests.plain_python import split_hash_fraction
from tests.support import Stopped, assert_same_rows


def get_ratings_split(archive, low: float = 0, high: float = 1) -> list[tuple]:
    rows = archive.sql(
        f"SELECT line_id, user_id, movie_id, rating FROM ({INGEST_RATINGS})"
    )
    return [row for row in rows if low <= split_hash_fraction(*row[1:3]) < high]


def drop_cold_start_rows(train: list[tuple], test: list[tuple]) -> list[tuple]:
    users = {row[1] for row in train}
    movies = {row[2] for row in train}
    return [row for row in test if row[1] in users and row[2] in movies]


def get_factor_vectors(archive) -> tuple[dict, dict]:
    factors = {
        "user": defaultdict(lambda: np.zeros(8)),
        "movie": defaultdict(lambda: np.zeros(8)),
    }
    for row in archive.rows("als_factors"):
        factors[row.side][row.id][row.factor] = row.weight
    return dict(factors["user"]), dict(factors["movie"])


def rms(residuals) -> float:
    return float(np.sqrt(np.mean(np.square(list(residuals)))))


def mean_baseline_rmse(archive) -> float:
    train = get_ratings_split(archive, 0, 0.9)
    mean = np.mean([row[3] for row in train])
    return rms(
        row[3] - mean
        for row in drop_cold_start_rows(train, get_ratings_split(archive, 0.9))
    )


def assert_user_factors_minimise_loss(
    ratings: list[tuple], users: dict, movies: dict
) -> None:
    by_user = defaultdict(list)
    for user, movie, rating in ratings:
        by_user[user].append((movies[movie], rating))
    for user, observations in by_user.items():
        factors, y = map(np.array, zip(*observations))
        penalty = 0.1 * len(y) * np.eye(factors.shape[1])
        assert users[user] == pytest.approx(
            np.linalg.solve(factors.T @ factors + penalty, factors.T @ y), abs=1e-4
        )


def brute_force_top_k(
    users: dict, movies: dict, k: int = 10, excluded=frozenset()
) -> list[tuple]:
    recs = []
    for user, user_vec in users.items():
        scores = {
            movie: float(user_vec @ vec)
            for movie, vec in movies.items()
            if (user, movie) not in excluded
        }
        top_k = sorted(scores, key=lambda movie: (-scores[movie], movie))[:k]
        recs += [
            (user, rank, movie, scores[movie]) for rank, movie in enumerate(top_k, 1)
        ]
    return recs


def test_factors_cover_all_ids_and_minimise_loss(archive):
    ratings = [row[1:] for row in get_ratings_split(archive)]
    counts = Counter(
        key for user, movie, _ in ratings for key in (("user", user), ("movie", movie))
    )
    expected = [
        (*key, factor, count) for key, count in counts.items() for factor in range(8)
    ]
    assert_same_rows([row[:4] for row in archive.rows("als_factors")], expected)
    assert_user_factors_minimise_loss(ratings, *get_factor_vectors(archive))


def test_training_rmse_is_well_below_rating_stddev(sample):
    (users, movies), ratings = get_factor_vectors(sample), get_ratings_split(sample)
    rmse = rms(
        rating - users[user] @ movies[movie] for _, user, movie, rating in ratings
    )
    assert rmse <= 0.7 * np.std([row[3] for row in ratings])


@pytest.mark.parametrize(
    ("count", "blocks", "expected"),
    [
        (100_000, None, (2, 2)),
        (49_000_000, None, (28, 4)),
        (100_000_000, None, (40, 5)),
        (100, 9, (9, 9)),
    ],
)
def test_als_block_counts_scale_with_input_size_unless_overridden(
    spark, count, blocks, expected
):
    ratings_df = spark.range(count).selectExpr(
        "id DIV 50 AS user_id", "id % 4000 AS movie_id", "3d AS rating"
    )
    with patch.object(
        ALS, "fit", autospec=True, side_effect=Stopped
    ) as mock_fit, pytest.raises(Stopped):
        RatingMatrix(ratings_df, blocks=blocks).fit()
    estimator = mock_fit.call_args.args[0]
    assert (estimator.getNumUserBlocks(), estimator.getNumItemBlocks()) == expected


def test_join_solver_minimises_loss_with_skewed_user(spark, tmp_path):
    rng = np.random.default_rng(2)
    pairs = [
        (0 if rng.random() < 0.4 else int(rng.integers(1, 30)), int(rng.integers(20)))
        for _ in range(900)
    ]
    ratings = [(user, movie, 1.0 + (user % 3) * (movie % 3)) for user, movie in pairs]
    ratings_df = create_small_dataframe(
        spark, ratings, "user_id int, movie_id int, rating double"
    )
    RatingMatrix(ratings_df, solver="joins").fit(
        rank=3, iterations=4, path=str(tmp_path)
    )

    model = FactorModel.load(spark, str(tmp_path))
    assert_user_factors_minimise_loss(
        ratings, dict(model.users.collect()), dict(model.movies.collect())
    )
    num_scored, rmse = model.error(ratings_df)
    assert num_scored == 900 and rmse < 0.3 * np.std(
        [rating for _, _, rating in ratings]
    )


def test_join_solver_meets_rmse_thresholds(spark, sample):
    train = get_ratings_split(sample, 0, 0.9)
    holdout = get_ratings_split(sample, 0.9)
    schema = "line_id bigint, user_id int, movie_id int, rating double"
    train_df = materialize(create_small_dataframe(spark, train, schema))
    model = RatingMatrix(train_df, solver="joins").fit()
    assert model.error(train_df)[1] <= 0.7 * np.std([row[3] for row in train])
    assert model.error(create_small_dataframe(spark, holdout, schema))[
        1
    ] <= 0.8 * mean_baseline_rmse(sample)


def test_refresh_solves_user_factors_against_pre_cutoff_movies(archive):
    ratings = archive.sql(
        f"SELECT user_id, movie_id, rating, rated_at < {REFRESH_CUTOFF} FROM ({INGEST_RATINGS})"
    )
    known_users, known_movies = (
        Counter(row[index] for row in ratings if row[3]) for index in (0, 1)
    )
    eligible_ratings = [row[:3] for row in ratings if row[1] in known_movies]
    rows = archive.rows("recommender_refresh_job")
    expected = [("movie", movie, n, False) for movie, n in known_movies.items()]
    expected += [
        ("user", user, n, user not in known_users)
        for user, n in Counter(row[0] for row in eligible_ratings).items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    users, movies = (
        {row.id: np.array(row.weights) for row in rows if row.side == side}
        for side in ("user", "movie")
    )
    assert_user_factors_minimise_loss(eligible_ratings, users, movies)
    actual_recs = [
        (row.id, rank, movie)
        for row in rows
        for rank, movie in enumerate(row.top_movies or [], 1)
    ]
    assert_same_rows(actual_recs, [rec[:3] for rec in brute_force_top_k(users, movies)])


def test_similar_movies_have_highest_cosine_similarity(archive):
    _, movies = get_factor_vectors(archive)
    unit_vectors = {
        movie: vec / (np.linalg.norm(vec) or 1) for movie, vec in movies.items()
    }
    titles = {movie: title for movie, title, *_ in archive.sql(MOVIE_CATALOGUE_UPSERT)}
    similarities = defaultdict(list)
    for row in sorted(archive.rows("similar_movies_job"), key=lambda row: row.place):
        assert (
            row.title == titles.get(row.similar_id) and row.similar_id != row.movie_id
        )
        assert row.similarity == pytest.approx(
            unit_vectors[row.movie_id] @ unit_vectors[row.similar_id]
        )
        similarities[row.movie_id].append(row.similarity)
    matrix = np.array(list(unit_vectors.values()))
    for index, (movie, vec) in enumerate(unit_vectors.items()):
        assert similarities[movie] == pytest.approx(
            np.sort(np.delete(matrix @ vec, index))[::-1][:10]
        )


def test_holdout_predictions_exclude_cold_start_rows(archive):
    expected = drop_cold_start_rows(
        get_ratings_split(archive, 0, 0.9), get_ratings_split(archive, 0.9)
    )
    assert_same_rows(
        [row[:4] for row in archive.rows("als_holdout_predictions")], expected
    )


def test_holdout_rmse_beats_mean_baseline(sample):
    rows = sample.rows("als_holdout_predictions")
    rmse = rms(row.rating - row.prediction for row in rows)
    (best,) = (row for row in sample.rows("als_tuned") if row.best)
    assert max(rmse, best.test_rmse) <= 0.8 * mean_baseline_rmse(sample)
    assert_same_rows(
        {row[2:] for row in sample.rows("movie_recommender_job")}, [(len(rows), rmse)]
    )


def test_grid_search_selects_lowest_validation_rmse(archive):
    rows = archive.rows("als_tuned")
    (best,) = (row for row in rows if row.best)
    validation = drop_cold_start_rows(
        get_ratings_split(archive, 0, 0.81), get_ratings_split(archive, 0.81, 0.9)
    )
    assert {row[:3] for row in rows} == set(product(*PARAM_GRID.values()))
    assert {row.validation_rows for row in rows} == {len(validation)}
    assert (best.validation_rmse or 0) == min(row.validation_rmse or 0 for row in rows)
    assert all(row.test_rmse is None for row in rows if not row.best)


def test_recommendations_match_top_k_from_published_factors(archive):
    users, movies = get_factor_vectors(archive)
    assert_same_rows(
        archive.rows("recommend_all_users"), brute_force_top_k(users, movies)
    )

    titles = {
        movie: (title, year)
        for movie, title, year, _, _ in archive.sql(MOVIE_CATALOGUE_UPSERT)
    }
    catalogue_movies = {movie: vec for movie, vec in movies.items() if movie in titles}
    unseen_recs = brute_force_top_k(
        users,
        catalogue_movies,
        excluded={row[1:3] for row in get_ratings_split(archive)},
    )
    expected = [
        (user, rank, movie, *titles[movie], score)
        for user, rank, movie, score in unseen_recs
    ]
    assert_same_rows(archive.rows("recommend_unseen"), expected)


def test_recommendation_report_has_one_entry_per_matching_catalogue_row(archive):
    users, movies = get_factor_vectors(archive)
    names = defaultdict(list)
    for _, movie, title, year, _ in sorted(archive.sql(INGEST_MOVIES)):
        names[movie].append(f"{title} ({year})")
    expected = {user: [] for user in users}
    for user, _, movie, score in brute_force_top_k(users, movies):
        expected[user] += [
            (name, pytest.approx(score, rel=1e-6)) for name in names[movie]
        ]
    actual = {
        user: [
            (name, float(score))
            for name, _, score in (entry.rpartition(" - ") for entry in entries)
        ]
        for user, entries in archive.rows("recommendation_report")
    }
    assert actual == expected


def test_recommender_job_returns_requested_users_in_training_set(archive):
    rows = archive.rows("movie_recommender_job")
    assert {row.user_id for row in rows} == {456, 234, 101, 23} & {
        row[1] for row in get_ratings_split(archive, 0, 0.9)
    }
    for row in rows:
        scores = [
            float(re.fullmatch(r".* \(-?\d+\) - (-?\d+\.\d+)", entry)[1])
            for entry in row.recommendations
        ]
        assert scores and scores == sorted(scores, reverse=True)


@pytest.mark.parametrize("tier_size", [1000, 3], ids=["one tier", "many tiers"])
@pytest.mark.parametrize("with_exclusions", [False, True])
def test_top_movies_match_brute_force(spark, tier_size, with_exclusions):
    # Small integer factors produce many ties, negative scores and zero vectors.
    rng = np.random.default_rng(4)
    users = {user: rng.integers(-2, 3, 2) * (user != 0) for user in range(-3, 30)}
    movies = {movie: rng.integers(-3, 4, 2) for movie in range(-5, 35)}
    excluded = {
        pair
        for pair in product(users, movies)
        if pair[0] == 1 or rng.random() < (pair[0] % 3) * 0.47
    }

    def make_df(vectors: dict, id_col: str):
        return create_small_dataframe(
            spark,
            [(k, v.tolist()) for k, v in vectors.items()],
            f"{id_col} int, factors array<float>",
        )

    exclude_df = create_small_dataframe(
        spark, [*excluded, *excluded, (2, 999)], "user_id int, movie_id int"
    )
    recs_df = top_movies(
        make_df(users, "user_id"),
        make_df(movies, "movie_id"),
        5,
        exclude_df if with_exclusions else None,
        tier_size,
        8,
    )
    assert_same_rows(
        recs_df,
        brute_force_top_k(users, movies, 5, excluded if with_exclusions else set()),
    )
