"""Single-machine reference implementations of the models, used to verify results that have no reference SQL."""

import numpy as np
import pandas as pd

from halfstar.queries import sql
from tests.comparison import run_sql

KEYS = {
    "item": ["item_id"],
    "user": ["user_id"],
    "item_year": ["item_id", "year_rated"],
    "user_genre": ["user_id", "genres"],
}


def load(data_dir: str, table: str) -> pd.DataFrame:
    """Load a table's valid rows with the ``year_rated`` and ``genres`` features."""
    return run_sql(sql.select_with_features(table), data_dir).to_pandas()


def biases(
    train: pd.DataFrame, holdout: pd.DataFrame, lams=(2, 5, 40, 8), min_genre_count=1000
) -> pd.DataFrame:
    """Compute the four regularised bias terms for each holdout row."""
    df = pd.concat([train, holdout], ignore_index=True)
    is_train = pd.Series(df.index < len(train))
    has_min_support = is_train.groupby(df.genres).transform("sum") >= min_genre_count
    centred_rating = df.rating - train.rating.mean()

    def fit_bias(term: str, residual: pd.Series, lam: float) -> pd.Series:
        keys = [df[key] for key in KEYS[term]]
        total = (residual * is_train).groupby(keys).transform("sum")
        count = is_train.groupby(keys).transform("sum")
        return (total / (count + lam)).fillna(0)

    unregularised_item = fit_bias("item", centred_rating, 0)
    item = fit_bias("item", centred_rating, lams[0])
    user = fit_bias("user", centred_rating - unregularised_item, lams[1])
    item_year = fit_bias(
        "item_year", centred_rating - unregularised_item - user, lams[2]
    )
    user_genre = (
        fit_bias("user_genre", centred_rating - item - user - item_year, lams[3])
        * has_min_support
    )
    return pd.DataFrame(dict(zip(KEYS, [item, user, item_year, user_genre])))[
        ~is_train
    ].reset_index(drop=True)


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))
