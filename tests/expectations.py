"""Result checks for queries with no SQL equivalent. Each takes the query result and the folder of input tables."""

from __future__ import annotations

import hashlib
from itertools import product

import numpy as np
import pandas as pd
from numpy.testing import assert_allclose

from tastemill.queries import inputs_sql, plays_sql, serving_sql, stories_sql, text_sql
from tests import brute_force as brute
from tests.brute_force import Ratings, documents, sql_to_pandas, to_matrix

SETTING = ["factor_rank", "reg", "rounds", "alpha"]
BINARY_GRID = list(product((5, 10), (0.1, 0.01), (5, 10), (0.01, 0.1)))
COUNT_GRID = list(product((5, 10), (0.01, 0.1, 1), (5,), (0.1, 10)))
FOUR_CATEGORIES = "FROM posts WHERE category IN ('lore.tides', 'lore.omens', 'craft.lenses', 'field.comets')"


def approx_rating_stats(result: pd.DataFrame, folder: str) -> None:
    exact = sql_to_pandas(
        f"""WITH {inputs_sql.PAIRS}
            SELECT coalesce(delivery::VARCHAR, 'all') AS scope, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
                   count(DISTINCT song_id) AS n_songs, count(DISTINCT (user_id, song_id)) AS n_pairs
            FROM complete GROUP BY ROLLUP (delivery)""",
        folder,
    ).set_index("scope")
    assert sorted(result.scope) == sorted(exact.index)
    errors = (result.set_index("scope").loc[exact.index] - exact).abs()
    assert not errors.n_rows.any()
    assert (errors <= np.maximum(0.05 * exact, 3)).all(axis=None)


def approx_play_quantiles(result: pd.DataFrame, folder: str) -> None:
    pairs = sql_to_pandas(f"WITH {inputs_sql.PAIRS} FROM pairs", folder)
    totals = {"pair": pairs.plays} | {
        side: pairs.groupby(f"{side}_id").plays.sum() for side in ("user", "song")
    }
    assert sorted(zip(result.level, result.percent)) == sorted(
        product(totals, (25, 50, 75, 90, 95, 99))
    )
    for level, percent, n, plays in result.itertuples(index=False):
        assert n == len(totals[level]) and (totals[level] == plays).any()
        assert (
            (totals[level] < plays).mean() - 0.002
            <= percent / 100
            <= (totals[level] <= plays).mean() + 0.002
        )


def stream_encode_triplets(result: pd.DataFrame, folder: str) -> None:
    complete = sql_to_pandas(f"WITH {inputs_sql.PAIRS} FROM complete", folder)
    assert sorted(result[complete.columns].itertuples(index=False)) == sorted(
        complete.itertuples(index=False)
    )
    for side in ("user", "song"):
        id_mapping = result[[f"{side}_id", f"{side}_idx"]].drop_duplicates()
        assert sorted(id_mapping[f"{side}_idx"]) == list(
            range(complete[f"{side}_id"].nunique())
        )


def triplets_to_recommendations(result: pd.DataFrame, folder: str) -> None:
    pairs = sql_to_pandas(
        f"WITH {inputs_sql.PAIRS} SELECT *, plays >= 3 AS liked FROM pairs", folder
    )
    tracks = sql_to_pandas(
        f"FROM ({serving_sql.SCAN_TRACK_LINES}) ORDER BY track_id, title", folder
    )
    titles = tracks.groupby("song_id").title.first()
    ratings = Ratings(pairs, "user_id", "song_id")
    liked = ratings.matrix("liked")
    users, songs = brute.fit_factors(liked)
    is_candidate = (
        (ratings.matrix("n_rows") == 0)
        & ratings.songs.isin(titles.index)
        & liked.any(axis=1)[:, None]
    )
    expected = brute.get_top_k_ids(
        np.where(is_candidate, users @ songs.T, -np.inf), ratings.songs.to_numpy(), 20
    )
    expected = {
        user: set(top_k) for user, top_k in zip(ratings.users, expected) if top_k
    }

    _assert_consecutive_ranks(result, "user_id", "song_id")
    assert is_candidate[
        ratings.users.get_indexer(result.user_id),
        ratings.songs.get_indexer(result.song_id),
    ].all()
    assert result.title.tolist() == titles[result.song_id].tolist()
    actual = result.groupby("user_id").song_id.agg(set)
    assert actual.map(len).to_dict() == {
        user: len(top_k) for user, top_k in expected.items()
    }
    assert (
        np.mean(
            [len(actual[user] & top_k) / len(top_k) for user, top_k in expected.items()]
        )
        >= 0.6
    )


def fit_implicit_factors(result: pd.DataFrame, folder: str) -> None:
    ratings = Ratings(brute.load_split_ratings(folder))
    liked = ratings.matrix("preference")
    user_rows, song_rows = (
        result[result.side == side].sort_values("idx") for side in ("user", "song")
    )
    assert (user_rows.idx.tolist(), song_rows.idx.tolist()) == (
        ratings.users.tolist(),
        ratings.songs.tolist(),
    )
    users = to_matrix(user_rows.features, 10)
    songs = to_matrix(song_rows.features, 10)
    assert not users[~liked.any(axis=1)].any() and not songs[~liked.any(axis=0)].any()
    assert_allclose(users, brute.solve_factors(liked, songs), atol=1e-3)
    baseline_loss = brute.implicit_loss(liked, 0 * users, 0 * songs)
    converged_loss = brute.implicit_loss(liked, *brute.fit_factors(liked, rounds=60))
    assert baseline_loss - brute.implicit_loss(liked, users, songs) >= 0.9 * (
        baseline_loss - converged_loss
    )


def predict_held_out(result: pd.DataFrame, folder: str) -> None:
    ratings = brute.load_split_ratings(folder)
    training = Ratings(ratings[ratings.set_name == "training"])
    held_out = ratings[ratings.set_name != "training"]
    model = brute.fit_factors(training.matrix("preference"))
    expected = held_out.assign(score=training.scores(*model, held_out)).dropna()
    joined = result.merge(
        expected,
        on=["user_idx", "song_idx", "set_name", "preference"],
        suffixes=("", "_expected"),
    )
    assert len(result) == len(joined) == len(expected)
    assert np.isfinite(joined.score).all()
    positives = training.rows[training.rows.preference == 1]
    assert not joined.score[
        ~(
            joined.user_idx.isin(positives.user_idx)
            & joined.song_idx.isin(positives.song_idx)
        )
    ].any()
    assert joined.score.corr(joined.score_expected) >= 0.5


def train_binary_recommender(result: pd.DataFrame, folder: str) -> None:
    _assert_grid_search_results(result, folder, BINARY_GRID, "preference")


def train_count_recommender(result: pd.DataFrame, folder: str) -> None:
    _assert_grid_search_results(result, folder, COUNT_GRID, "plays")


def train_on_encoded_table(result: pd.DataFrame, folder: str) -> None:
    encoded = sql_to_pandas(plays_sql.ENCODE_TRIPLET_FILES, folder)
    rows = (
        encoded.astype({"plays": "int64"})
        .groupby(["user_idx", "song_idx"], as_index=False)
        .plays.sum()
    )
    digests = (
        hashlib.md5(f"{user}|{song}".encode()).hexdigest()
        for user, song in zip(rows.user_idx, rows.song_idx)
    )
    rows = rows.assign(
        preference=1 * (rows.plays >= 3),
        tenth=[int(digest[:8], 16) % 10 for digest in digests],
    )
    training = Ratings(rows[rows.tenth < 6])
    model = []
    for side in ("user", "song"):
        actual = result[result.side == side].sort_values("idx")
        assert list(zip(actual.idx, actual.raw_id)) == sorted(
            set(zip(encoded[f"{side}_idx"], encoded[f"{side}_id"]))
        )
        counts = (
            training.rows.groupby(f"{side}_idx")
            .preference.agg(["size", "sum"])
            .reindex(actual.idx, fill_value=0)
        )
        assert (
            actual[["n_training", "n_liked"]].to_numpy().tolist()
            == counts.to_numpy().tolist()
        )
        assert actual.features.isna().tolist() == (actual.n_training == 0).tolist()
        model.append(np.vstack(actual.features.dropna().tolist()))

    ((grid_index, *rmses),) = set(
        zip(result.grid_index, result.validation_rmse, result.test_rmse)
    )
    _, reg, _, alpha = BINARY_GRID[grid_index]
    assert_allclose(
        model[0],
        brute.solve_factors(training.matrix("preference"), model[1], reg, alpha),
        atol=1e-3,
    )
    for rmse, held_out in zip(
        rmses, (rows[rows.tenth.between(6, 7)], rows[rows.tenth > 7])
    ):
        squared_errors = (training.scores(*model, held_out) - held_out.preference) ** 2
        assert_allclose(rmse, np.sqrt(np.nansum(squared_errors) / len(squared_errors)))


def compare_recommenders(result: pd.DataFrame, folder: str) -> None:
    result = result.set_index("recommender").sort_index()
    ratings = brute.load_split_ratings(folder)
    assert result.index.tolist() == ["binary", "count", "popular"]
    assert result.index[result.is_best].tolist() == [result.n_hits.idxmax()]
    splits = dict(list(ratings.groupby("set_name")))
    training = Ratings(splits["training"])
    validation = splits["validation"]
    liked = training.matrix("preference")
    relevant = (
        splits["test"].query("preference == 1").groupby("user_idx").song_idx.agg(set)
    )
    relevant = relevant[relevant.index.isin(training.users[liked.any(axis=1)])]
    rated = ratings[ratings.set_name != "test"].groupby("user_idx").song_idx.agg(list)
    is_rated = np.array([training.songs.isin(rated[user]) for user in relevant.index])
    assert set(zip(result.n_users, result.n_relevant)) == {
        (len(relevant), relevant.map(len).sum())
    }

    def count_hits(scores: np.ndarray) -> np.ndarray:
        recommendations = brute.get_top_k_ids(
            np.where(is_rated, -np.inf, scores), training.songs.to_numpy(), 20
        )
        return np.array(
            [
                len(song_ids.intersection(top_k))
                for song_ids, top_k in zip(relevant, recommendations)
            ]
        )

    hits = count_hits(liked.sum(axis=0))
    metrics = [
        hits.sum(),
        np.mean(hits > 0),
        hits.mean() / 20,
        np.mean(hits / relevant.map(len)),
    ]
    assert_allclose(
        result.loc["popular", "n_hits":"recall_at_20"].astype(float), metrics
    )
    for name, grid, target in (
        ("binary", BINARY_GRID, "preference"),
        ("count", COUNT_GRID, "plays"),
    ):
        models = (
            brute.fit_factors(training.matrix(target), k, n, reg=reg, alpha=alpha)
            for k, reg, n, alpha in grid
        )
        labels = validation[target]
        users, songs = min(
            models,
            key=lambda model: np.nansum(
                (training.scores(*model, validation) - labels) ** 2
            ),
        )
        hits = count_hits(users[training.users.get_indexer(relevant.index)] @ songs.T)
        assert abs(result.hit_rate[name] - np.mean(hits > 0)) <= 3 / np.sqrt(
            len(relevant)
        )


def stream_recommendations(result: pd.DataFrame, folder: str) -> None:
    songs = brute.load_saved_factors(folder, "song")
    plays = brute.load_split_ratings(folder).pivot(
        index="user_idx", columns="song_idx", values="plays"
    )
    plays = plays.reindex(columns=songs.index).loc[lambda df: (df >= 3).any(axis=1)]
    scores = (
        brute.solve_factors((plays >= 3).to_numpy(float), songs.to_numpy())
        @ songs.to_numpy().T
    )
    rankings = brute.get_top_k_ids(
        np.where(plays.isna(), scores, -np.inf), songs.index.to_numpy(), 20, decimals=9
    )
    expected = [
        (user, *entry)
        for user, top_k in zip(plays.index, rankings)
        for entry in enumerate(top_k, 1)
    ]
    assert sorted(zip(result.user_idx, result["rank"], result.song_idx)) == expected
    indices = plays.index.get_indexer(result.user_idx), songs.index.get_indexer(
        result.song_idx
    )
    assert_allclose(result.score, scores[indices], atol=1e-12)


def resume_grid_search(result: pd.DataFrame, folder: str) -> None:
    _assert_grid_search_results(result, folder, BINARY_GRID, "preference")
    assert result.sort_values("grid_index").attempt.tolist() == [1] * 8 + [2] * 8


def refresh_user_factors(result: pd.DataFrame, folder: str) -> None:
    ratings = Ratings(brute.load_split_ratings(folder))
    songs = brute.load_saved_factors(folder, "song")
    liked = pd.DataFrame(ratings.matrix("preference"), columns=ratings.songs).reindex(
        columns=songs.index, fill_value=0
    )
    _assert_matrix_entries(
        result,
        "user_idx",
        ratings.users,
        brute.solve_factors(liked.to_numpy(), songs.to_numpy()),
    )


def warm_start_factors(result: pd.DataFrame, folder: str) -> None:
    ratings = Ratings(brute.load_split_ratings(folder))
    initial_factors = (
        brute.load_saved_factors(folder, "user")
        .reindex(ratings.users, fill_value=0)
        .to_numpy()
    )
    users, songs = brute.run_als(
        ratings.matrix("preference"), initial_factors, rounds=5
    )
    _assert_matrix_entries(result[result.side == "user"], "idx", ratings.users, users)
    _assert_matrix_entries(result[result.side == "song"], "idx", ratings.songs, songs)


def approx_recommend_all_users(result: pd.DataFrame, folder: str) -> None:
    exact = (
        sql_to_pandas(serving_sql.RECOMMEND_ALL_USERS, folder).groupby("user_idx").score
    )
    users = brute.load_saved_factors(folder, "user")
    songs = brute.load_saved_factors(folder, "song")
    _assert_consecutive_ranks(result, "user_idx", "song_idx")
    assert result.groupby("user_idx").size().to_dict() == exact.size().to_dict()
    assert result.merge(brute.load_split_ratings(folder)).empty
    products = users.loc[result.user_idx].to_numpy() * songs.loc[result.song_idx]
    assert_allclose(result.score, products.sum(axis=1), atol=1e-12)
    assert (
        np.mean(
            result.score.to_numpy() >= exact.min()[result.user_idx].to_numpy() - 1e-12
        )
        >= 0.9
    )


def recommend_from_play_records(result: pd.DataFrame, folder: str) -> None:
    records = sql_to_pandas(
        "FROM profile_plays WHERE user_idx IS NOT NULL AND song_idx IS NOT NULL", folder
    )
    songs = brute.load_saved_factors(folder, "song")
    titles = sql_to_pandas(serving_sql.SONG_TITLES, folder).set_index("song_idx")
    plays = (
        records.groupby(["user_idx", "song_idx"])
        .plays.sum()
        .unstack()
        .reindex(columns=songs.index)
    )
    plays = plays[(plays >= 3).any(axis=1)]
    scores = (
        brute.solve_factors((plays >= 3).to_numpy(float), songs.to_numpy()) @ songs.T
    )
    scores = scores.set_axis(plays.index).where(
        plays.isna() & songs.index.isin(titles.index)
    )

    _assert_consecutive_ranks(result, "user_idx", "song_idx")
    assert set(result.user_idx) == set(plays.index)
    assert result.title.tolist() == titles.title[result.song_idx].tolist()
    for user, top_k in result.sort_values("rank").groupby("user_idx"):
        assert_allclose(top_k.score, scores.loc[user].dropna().nlargest(20), atol=1e-12)
        assert_allclose(top_k.score, scores.loc[user, top_k.song_idx], atol=1e-12)


def shuffle_corpus(result: pd.DataFrame, folder: str) -> None:
    _align_to_posts(result, documents(folder))
    assert sorted(result.position) == list(range(len(result)))
    assert abs(result.position.corr(result.post_id.rank())) <= 4 / np.sqrt(len(result))


def approx_similar_post_pairs(result: pd.DataFrame, folder: str) -> None:
    exact = sql_to_pandas(
        f"FROM ({text_sql.SIMILAR_POST_PAIRS}) WHERE round(similarity, 9) >= 0.8",
        folder,
    )
    joined = exact.merge(
        result, "left", ["post_a", "post_b"], suffixes=("", "_found"), validate="1:1"
    )
    matched = joined.dropna()
    missed = joined[joined.similarity_found.isna()]
    assert len(matched) == len(result)
    assert_allclose(matched.similarity_found, matched.similarity)
    assert (
        len(missed) <= np.ceil(len(exact) / 10) and (missed.similarity < 1 - 1e-9).all()
    )


def cluster_posts_minibatch(result: pd.DataFrame, folder: str) -> None:
    _assert_clustered(result, documents(folder, FOUR_CATEGORIES), settled=0.9)


def describe_post_clusters(result: pd.DataFrame, folder: str) -> None:
    posts = documents(folder, FOUR_CATEGORIES)
    categories, centres = posts.category_means(posts.vectors)
    assert result.cluster.is_unique and result.n_posts.sum() == len(posts.ids)
    assert result.main_share.between(1 / len(categories), 1).all() and set(
        result.main_category
    ) <= set(categories)
    assert all(
        len(set(terms) & set(posts.features)) == 10 for terms in result.top_terms
    )
    best_cluster = result.loc[(result.n_posts * result.main_share**4).idxmax()]
    category_terms = (
        pd.DataFrame(centres, categories, posts.features)
        .loc[best_cluster.main_category]
        .nlargest(10)
    )
    assert len(set(best_cluster.top_terms) & set(category_terms.index)) >= 3


def cluster_posts_kmeans(result: pd.DataFrame, folder: str) -> None:
    _assert_clustered(result, documents(folder), settled=0.98)


def cluster_posts_hashed(result: pd.DataFrame, folder: str) -> None:
    _assert_clustered(
        result, documents(folder, weights=text_sql.HASHED_TFIDF), settled=0.9
    )


def cluster_posts_lsa(result: pd.DataFrame, folder: str) -> None:
    posts = documents(folder)
    coords = to_matrix(_align_to_posts(result, posts).coords, 20)
    _assert_lsa_coords(coords, posts)
    _assert_clustered(
        result,
        brute.Documents(posts.ids, posts.categories, np.arange(20), coords),
        settled=0.9,
    )


def cluster_story_titles(result: pd.DataFrame, folder: str) -> None:
    select_clause = (
        "SELECT object_id AS post_id, NULL::VARCHAR AS category, title AS body"
    )
    titles = documents(folder, f"{select_clause} FROM ({stories_sql.UPSERT_STORIES})")
    assert sorted(result.object_id) == sorted(titles.ids)
    result = result.set_index("object_id").loc[titles.ids]
    assert result.n_terms.tolist() == np.count_nonzero(titles.vectors, axis=1).tolist()
    assert result.cluster.isna().tolist() == (result.n_terms == 0).tolist()
    points = titles.vectors[result.n_terms > 0]
    clusters = result.cluster.dropna()
    assert (
        clusters.between(0, 7).all()
        and brute.stable_assignment_ratio(points, clusters) >= 0.98
    )
    if len(points) > 50:
        assert brute.between_group_sum_of_squares(points, clusters) >= 10 / len(
            points
        ) * brute.total_sum_of_squares(points)


def cluster_option_comparison(result: pd.DataFrame, folder: str) -> None:
    options = result[["hashing", "idf", "lsa", "minibatch"]]
    assert sorted(options.itertuples(index=False)) == list(
        product((False, True), repeat=4)
    )
    assert (
        result.drop(columns=options.columns)
        .stack(future_stack=True)
        .between(-1, 1)
        .all()
    )
    assert_allclose(
        result.v_measure, 2 / (1 / result.homogeneity + 1 / result.completeness)
    )
    assert result.adjusted_rand.mean() > 0
    # Changing the features always changes the silhouette. Changing the algorithm can yield the same clusters, but not in every case.
    for option, quantifier in (
        ("hashing", all),
        ("idf", all),
        ("lsa", all),
        ("minibatch", any),
    ):
        paired_scores = result.groupby(list(options.columns.drop(option))).silhouette
        assert quantifier(paired_scores.max() - paired_scores.min() > 1e-9), option
    assert result.silhouette[result.lsa].mean() > result.silhouette[~result.lsa].mean()


def lsa_projection(result: pd.DataFrame, folder: str) -> None:
    posts = documents(folder)
    result = _align_to_posts(result, posts)
    assert result.raw_length.between(0, 1).all()
    assert 0.98 <= (result.raw_length**2).sum() / (posts.svd[0] ** 2).sum() <= 1 + 1e-9
    _assert_lsa_coords(to_matrix(result.coords, 20), posts)


def lsa_explained_variance(result: pd.DataFrame, folder: str) -> None:
    posts = documents(folder)
    result = result.sort_values("component")
    singular_values, components = posts.svd
    assert result.component.tolist() == list(range(1, len(singular_values) + 1))
    assert result.singular_value.is_monotonic_decreasing
    assert_allclose(result.singular_value, singular_values, rtol=0.01)
    explained_ratio = (posts.vectors @ components.T).var(
        axis=0
    ).sum() / posts.vectors.var(axis=0).sum()
    assert_allclose(result.variance_ratio.sum(), explained_ratio, rtol=0.01)
    assert set(result.total_percent) == {int(100 * sum(result.variance_ratio))}


def lsa_top_terms(result: pd.DataFrame, folder: str) -> None:
    posts = documents(folder)
    categories, centres = posts.category_means(_compute_exact_lsa_coords(posts))
    assert sorted(set(result.category)) == categories.tolist()
    _assert_consecutive_ranks(
        result.rename(columns={"weight": "score"}), "category", "term"
    )
    for category, weights in zip(categories, centres @ posts.svd[1]):
        exact = pd.Series(weights, posts.features)
        top_terms = result[result.category == category]
        assert len(top_terms) == min(10, len(exact))
        assert_allclose(top_terms.weight, exact[top_terms.term], atol=0.005)
        assert (exact.drop(top_terms.term) <= exact[top_terms.term].min() + 0.01).all()


def kmeans_starting_centres(result: pd.DataFrame, folder: str) -> None:
    posts = documents(folder)
    result = result.sort_values("cluster")
    assert result.cluster.tolist() == list(range(posts.categories.nunique()))
    centres = posts.vectors[pd.Index(posts.ids).get_indexer(result.post_id)]
    for i, (centre, row) in enumerate(zip(centres, result.itertuples())):
        assert list(row.indices) == np.flatnonzero(centre).tolist()
        assert_allclose(row.values, centre[centre > 0])
        if i:
            assert row.squared_distance > 0
            assert_allclose(
                row.squared_distance, ((centres[:i] - centre) ** 2).sum(axis=1).min()
            )


def kmeans_from_category_centres(result: pd.DataFrame, folder: str) -> None:
    posts = documents(folder)
    categories, initial_centres = posts.category_means(posts.vectors)
    clusters, centres = brute.kmeans(posts.vectors, initial_centres)
    result = _align_to_posts(result, posts)
    assert result.cluster.tolist() == categories[clusters].tolist()
    distances = brute.squared_distances(posts.vectors, centres)
    assert_allclose(
        result.squared_distance,
        distances[np.arange(len(clusters)), clusters],
        atol=1e-9,
    )


def minibatch_kmeans_pass(result: pd.DataFrame, folder: str) -> None:
    rows, points = _load_valid_embeddings(folder)
    labels = np.unique(rows.label.dropna())
    centres = np.array([points[rows.label == label].mean(axis=0) for label in labels])
    clusters = np.full(len(points), -1)
    for batch in range(10):
        clusters[rows.vec_id % 10 == batch] = brute.find_nearest_centres(
            points[rows.vec_id % 10 == batch], centres
        )
        centres = brute.update_centres(points, clusters, centres)
    _assert_matrix_entries(result, "cluster", labels, centres)
    assert (
        result.groupby("cluster").n_assigned.max().tolist()
        == np.bincount(clusters, minlength=len(labels)).tolist()
    )


def stream_minibatch_centres(result: pd.DataFrame, folder: str) -> None:
    rows, points = _load_valid_embeddings(folder)
    centres = to_matrix(result.centre, 64)
    assert sorted(result.cluster) == list(range(rows.label.nunique()))
    assert result.n_assigned.sum() == len(points)
    assert_allclose(
        np.average(centres, axis=0, weights=result.n_assigned),
        points.mean(axis=0),
        atol=1e-12,
    )
    assert brute.squared_distances(points, centres).min(
        axis=1
    ).sum() <= 0.98 * brute.total_sum_of_squares(points)


def kmeans_best_of_restarts(result: pd.DataFrame, folder: str) -> None:
    users = brute.load_saved_factors(folder, "user")
    points = users.to_numpy()

    def compute_cost(clusters) -> float:
        return brute.total_sum_of_squares(points) - brute.between_group_sum_of_squares(
            points, clusters
        )

    for _, run in result.sort_values("user_idx").groupby("run"):
        assert (
            run.user_idx.tolist() == users.index.tolist()
            and run.cluster.between(0, 7).all()
        )
        assert_allclose(run.cost, compute_cost(run.cluster), atol=1e-9)
        assert brute.stable_assignment_ratio(points, run.cluster) >= 0.98
    runs = result.groupby("run").first()
    assert runs.index.tolist() == [1, 2, 3, 4, 5] and runs.index[
        runs.is_best
    ].tolist() == [runs.cost.idxmin()]
    initial_centres = (
        np.random.default_rng(seed).permutation(points)[:8] for seed in range(5)
    )
    assert runs.cost.min() <= 1.25 * min(
        compute_cost(brute.kmeans(points, centres)[0]) for centres in initial_centres
    )


def _assert_consecutive_ranks(df: pd.DataFrame, group_col: str, item_col: str) -> None:
    ordered = df.sort_values(
        [group_col, "score", item_col], ascending=[True, False, True]
    )
    assert (
        np.isfinite(df.score).all() and not df.duplicated([group_col, item_col]).any()
    )
    assert (
        ordered["rank"].tolist() == (ordered.groupby(group_col).cumcount() + 1).tolist()
    )


def _assert_matrix_entries(
    result: pd.DataFrame, key: str, ids, expected: np.ndarray
) -> None:
    actual = result.pivot(index=key, columns="dim", values="value")
    assert actual.index.tolist() == list(ids)
    assert_allclose(actual, expected, rtol=1e-7, atol=1e-10)


def _assert_grid_search_results(
    result: pd.DataFrame, folder: str, grid: list[tuple], target: str
) -> None:
    result, ratings = result.sort_values(
        "grid_index", ignore_index=True
    ), brute.load_split_ratings(folder)
    assert result.grid_index.tolist() == list(range(len(grid)))
    assert list(result[SETTING].itertuples(index=False)) == grid
    assert result.index[result.is_best].tolist() == [result.validation_rmse.idxmin()]
    splits = dict(list(ratings.groupby("set_name")))
    assert all(
        set(result[f"n_{name}"]) == {len(rows)}
        for name, rows in splits.items()
        if f"n_{name}" in result
    )
    assert (
        "test_rmse" not in result
        or result.test_rmse.notna().tolist() == result.is_best.tolist()
    )

    training = Ratings(splits["training"])
    for (rank, reg, n_iter, alpha), (_, row) in zip(grid, result.iterrows()):
        model = brute.fit_factors(
            training.matrix(target), rank, n_iter, reg=reg, alpha=alpha
        )
        for name in ("validation", "test"):
            if pd.notna(row.get(f"{name}_rmse")):
                errors = training.scores(*model, splits[name]) - splits[name][target]
                assert_allclose(
                    row[f"{name}_rmse"],
                    np.sqrt(np.nansum(errors**2) / len(errors)),
                    rtol=0.1,
                )


def _align_to_posts(result: pd.DataFrame, posts: brute.Documents) -> pd.DataFrame:
    result = result.sort_values("post_id", ignore_index=True)
    assert result.post_id.tolist() == posts.ids.tolist()
    assert (
        "category" not in result
        or result.category.tolist() == posts.categories.tolist()
    )
    return result


def _assert_clustered(
    result: pd.DataFrame, posts: brute.Documents, settled: float
) -> None:
    clusters = _align_to_posts(result, posts).cluster
    assert clusters.between(0, posts.categories.nunique() - 1).all()
    assert (
        clusters.groupby([vector.round(12).tobytes() for vector in posts.vectors])
        .nunique()
        .max()
        == 1
    )
    assert brute.stable_assignment_ratio(posts.vectors, clusters) >= settled
    assert (
        brute.between_group_sum_of_squares(posts.vectors, clusters)
        >= brute.between_group_sum_of_squares(posts.vectors, posts.categories) / 2
    )


def _compute_exact_lsa_coords(posts: brute.Documents) -> np.ndarray:
    points = posts.vectors @ posts.svd[1].T
    norms = np.linalg.norm(points, axis=1, keepdims=True)
    return np.divide(points, norms, out=np.zeros_like(points), where=norms > 1e-10)


def _assert_lsa_coords(coords: np.ndarray, posts: brute.Documents) -> None:
    """Compare with exact LSA using pairwise cosine similarities, which are invariant to SVD component signs."""
    norms = np.linalg.norm(coords, axis=1)
    exact = _compute_exact_lsa_coords(posts)
    assert (np.isclose(norms, 1) | (norms == 0)).all() and not norms[
        ~posts.vectors.any(axis=1)
    ].any()
    assert np.abs(coords @ coords[:200].T - exact @ exact[:200].T).mean() < 0.02


def _load_valid_embeddings(folder: str) -> tuple[pd.DataFrame, np.ndarray]:
    rows = sql_to_pandas("FROM embeddings WHERE len(embedding) = 64", folder)
    points = to_matrix(rows.embedding, 64)
    is_valid = np.isfinite(points).all(axis=1)
    return rows[is_valid], points[is_valid]
