import random

import pytest

from halfstar.errors import DataCheckError
from halfstar.models import recommend as recommending
from halfstar.models.bias_model import BiasModel, table_schema
from halfstar.models.fitting import BiasFit
from halfstar.models.terms import ITEM, ITEM_YEAR, USER, USER_GENRE, Term
from halfstar.session import create_local_dataframe
from halfstar.sources.dataset import Dataset
from tests.comparison import assert_same_table, collect_sorted_rows
from tests.samples import make_catalogue_df, make_ratings_df


def make_bias_model(spark, biases) -> BiasModel:
    def make_bias_table(term):
        rows = [
            (*(key if isinstance(key, tuple) else [key]), 1, bias)
            for key, bias in biases[term].items()
        ]
        return create_local_dataframe(spark, rows, table_schema(term))

    return BiasModel(
        3.5,
        1,
        1,
        dict.fromkeys(biases, 0),
        {term: make_bias_table(term) for term in biases},
    )


@pytest.mark.parametrize(
    ("shelf_size", "near_genres", "k"),
    [(62, 100, 10), (4, 5, 3), (62, 100, 100), (4, 5, 13)],
)
def test_top_k_matches_brute_force_scoring(
    spark, monkeypatch, shelf_size, near_genres, k
):
    monkeypatch.setattr(recommending, "SHELF_SIZE", shelf_size)
    monkeypatch.setattr(recommending, "NEAR_GENRES", near_genres)
    monkeypatch.setattr(recommending, "GENRE_BLOCK", 7)
    rng = random.Random(shelf_size)

    # Biases are multiples of 1/8 to produce many exact ties. Two genres are large; most others have one or two items.
    item_genres = {
        item: rng.choice(["Drama", "Drama", "0", f"rare {rng.randrange(200)}"])
        for item in range(-20, 800)
    }
    item_bias = {
        item: rng.randrange(-16, 16) / 8
        for item in [*item_genres, 5000]
        if rng.random() < 0.8
    }
    year_bias = {
        (item, year): rng.randrange(-4, 4) / 8
        for item in item_bias
        for year in (2020, 2021)
        if item % 3
    }
    scores = {
        item: item_bias.get(item, 0) + year_bias.get((item, 2021), 0)
        for item in item_genres
    }
    ranked_items = sorted(item_genres, key=lambda item: (-scores[item], item))
    dramas = [item for item in ranked_items if item_genres[item] == "Drama"]
    rated_by_user = {
        1: set(item_genres),
        2: set(ranked_items[:-2]),
        3: set(dramas[: 2 * shelf_size]),
        4: set(dramas[:200]) - set(dramas[3:200:61]),
        5: set(item_genres) - set(dramas),
        6: {5000},
        7: set(),
        8: set(ranked_items[:400]),
        **{
            user: set(rng.sample(ranked_items, rng.choice([1, 30, 700])))
            for user in range(9, 30)
        },
    }
    user_bias = {user: rng.randrange(-8, 8) / 8 for user in rated_by_user}
    user_genres = {
        (user, item_genres[item])
        for user, items in rated_by_user.items()
        for item in items & item_genres.keys()
    }
    user_genre_bias = {
        key: rng.randrange(-24, 24) / 8
        for key in sorted(user_genres)
        if rng.random() < 0.7
    }
    user_genre_bias |= {(3, "Drama"): 4.0, (4, "Drama"): 4.0, (7, "Drama"): -4.0}

    model = make_bias_model(
        spark,
        {
            ITEM: item_bias,
            USER: user_bias,
            ITEM_YEAR: year_bias,
            USER_GENRE: user_genre_bias,
        },
    )
    catalogue_rows = [
        (item, "", None if genre == "0" else genre)
        for item, genre in item_genres.items()
    ]
    rating_rows = [
        (user, item, 3.0, 1) for user, items in rated_by_user.items() for item in items
    ]
    unknown_user_row = (99, 1, 3.0, 1)
    catalogue = make_catalogue_df(spark, catalogue_rows)
    ratings = make_ratings_df(spark, [*rating_rows, *rating_rows, unknown_user_row])

    expected = []
    for user, rated_items in rated_by_user.items():
        baseline = 3.5 + user_bias[user]
        preds = {
            item: baseline + scores[item] + user_genre_bias.get((user, genre), 0)
            for item, genre in item_genres.items()
        }
        top_k = sorted(
            (-pred, item) for item, pred in preds.items() if item not in rated_items
        )[:k]
        expected += [
            (user, rank, item, preds[item]) for rank, (_, item) in enumerate(top_k, 1)
        ]
    assert_same_table(
        recommending.recommend(model, ratings, catalogue, k),
        create_local_dataframe(
            spark, expected, "user_id bigint, rank int, item_id bigint, pred double"
        ),
    )


def test_item_user_model_ranks_by_rounded_prediction(spark):
    model = make_bias_model(
        spark, {ITEM: {1: 0.5 + 4e-10, 2: 0.5 + 6e-10}, USER: {7: 3e-10, 8: 0.0}}
    )
    catalogue = make_catalogue_df(spark, [(1, "", "Drama"), (2, "", "Drama")])
    recommendations = recommending.recommend(
        model, make_ratings_df(spark, []), catalogue, k=1
    )
    assert collect_sorted_rows(recommendations.select("user_id", "item_id")) == [
        (7, 1),
        (8, 2),
    ]


def test_ranks_near_ties_across_genres_and_item_buckets(spark, monkeypatch):
    monkeypatch.setattr(recommending, "SHELF_SIZE", 4)
    rng = random.Random(0)
    item_genres = {
        item: rng.choice(["Drama", f"rare {rng.randrange(20)}"]) for item in range(80)
    }
    scores = {
        item: rng.randrange(3) / 8 + rng.randrange(8) * 2e-10 for item in item_genres
    }
    user_bias = {user: (user + 0.3) * 1e-10 for user in range(30)}
    rated_pairs = {
        (user, item) for user in user_bias for item in item_genres if rng.random() < 0.4
    }
    user_genre_bias = {
        (user, item_genres[item]): rng.randrange(-1, 2) / 8
        for user, item in sorted(rated_pairs)
    }
    model = make_bias_model(
        spark, {ITEM: scores, USER: user_bias, USER_GENRE: user_genre_bias}
    )

    expected = []
    for user, bias in user_bias.items():
        preds = {
            item: round(
                bias + user_genre_bias.get((user, genre), 0) + 3.5 + scores[item], 9
            )
            for item, genre in item_genres.items()
        }
        top_k = sorted(
            (-pred, item)
            for item, pred in preds.items()
            if (user, item) not in rated_pairs
        )[:3]
        expected += [(user, rank, item) for rank, (_, item) in enumerate(top_k, 1)]
    ratings = make_ratings_df(spark, [(*pair, 3.0, 1) for pair in rated_pairs])
    catalogue = make_catalogue_df(
        spark, [(item, "", genre) for item, genre in item_genres.items()]
    )
    assert (
        collect_sorted_rows(
            recommending.recommend(model, ratings, catalogue, k=3).drop("pred")
        )
        == expected
    )


def test_rejects_model_with_nonstandard_terms(spark):
    model = make_bias_model(spark, {Term("genre", ("genres",)): {"Drama": 1.0}})
    with pytest.raises(DataCheckError, match="standard"):
        recommending.recommend(
            model, make_ratings_df(spark, []), make_catalogue_df(spark)
        )


def test_prunes_item_buckets_that_cannot_reach_top_k(spark, medium_dir, monkeypatch):
    data = Dataset(spark, medium_dir)
    candidate_dfs = []
    original_fn = recommending._offered_shelves
    monkeypatch.setattr(
        recommending,
        "_offered_shelves",
        lambda *args: candidate_dfs.append(original_fn(*args)) or candidate_dfs[-1],
    )
    n_recommendations = recommending.recommend(
        BiasFit(data.train, data.catalogue).model(), data.train, data.catalogue
    ).count()
    assert candidate_dfs[0].count() < 1.5 * n_recommendations
