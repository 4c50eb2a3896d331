from halfstar.models import segments
from halfstar.sources.scratch import materialize
from tests.comparison import count_shuffled_rows


def test_each_iteration_shuffles_users_but_not_genre_preferences(spark, monkeypatch):
    n_users, n_genres = 600, 40
    value_expr = f"double(id div {n_genres} % 3 = id % {n_genres} % 3) AS value"
    genre_values = spark.range(n_users * n_genres).selectExpr(
        f"id div {n_genres} AS user_id", f"string(id % {n_genres}) AS genre", value_expr
    )
    users = spark.range(n_users).selectExpr("id AS user_id", "1L AS n")
    preferences = materialize(genre_values.unionByName(users, allowMissingColumns=True))
    iterations = []
    compute_centroids = segments._centres
    monkeypatch.setattr(
        segments,
        "_centres",
        lambda *args: iterations.append(1) or compute_centroids(*args),
    )
    n_shuffled = count_shuffled_rows(
        spark, lambda: segments.find_segments(preferences, 3)
    )
    assert len(iterations) > 1 and n_shuffled < preferences.count() + 3 * n_users * len(
        iterations
    )
