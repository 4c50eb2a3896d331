"""Shared SQL fragments for the DuckDB reference implementations of the queries."""

from collections.abc import Sequence

VALID_RATING_PREDICATE = """user_id IS NOT NULL AND item_id IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5
           AND ts BETWEEN 1 AND 2147483647"""
RATING_TIMESTAMP = (
    "make_timestamp(CASE WHEN ts BETWEEN 1 AND 2147483647 THEN ts END * 1000000)"
)
YEAR = f"year({RATING_TIMESTAMP})::INT"
SINGLE_GENRES = "unnest(list_distinct(regexp_extract_all(genres, '[^|]+')))"

PLAIN_PREDICTIONS = [
    "mu",
    "mu + m0",
    "mu + m0 + u0",
    "mu + m0 + u0 + y0",
    "mu + m0 + u0 + y0 + g0",
]
PARTLY_SHRUNK_PREDICTIONS = [
    "mu + m0 + u0 + y0 + g0",
    "mu + m + u0 + y0 + g0",
    "mu + m + u + y0 + g0",
    "mu + m + u + y + g0",
    "mu + m + u + y + g",
]

# Maps each term to its lambda grid and the full model's prediction with that term regularized by lam.
SWEEPS = {
    "item": ("range(11)", "mu + coalesce(m_sum / (n_item + lam), 0) + u0 + y0 + g0"),
    "user": ("range(11)", "mu + m + coalesce(u_sum / (n_user + lam), 0) + y0 + g0"),
    "item_year": (
        "range(0, 101, 10)",
        "mu + m + u + coalesce(y_sum / (n_item_year + lam), 0) + g0",
    ),
    "user_genre": (
        "range(11)",
        "mu + m + u + y + coalesce(g_sum / (n_user_genre + lam), 0)",
    ),
}


def select_with_features(source: str, condition: str = VALID_RATING_PREDICATE) -> str:
    """Build a query that filters ``source`` and adds the rating year and genre key."""
    return f"""
        SELECT r.*, {YEAR} AS year_rated, coalesce(genres, '0') AS genres
        FROM {source} r LEFT JOIN movies USING (item_id) WHERE {condition}"""


TABLES = f"""
    train AS ({select_with_features("ratings")}),
    test AS ({select_with_features("test_ratings")}),
    validation AS ({select_with_features("validation_ratings")}),
    feed AS ({select_with_features("rating_feed")})"""


def build_model_ctes(
    source: str = "train",
    lams: Sequence[object] = (2, 5, 40, 8),
    subtracted: str = "m0",
    min_count: int = 1000,
) -> str:
    """Build CTEs for the unregularized biases ``m0, u0, y0, g0`` and the regularized biases ``m, u, y, g``."""
    return f"""
    overall AS (SELECT count(*) AS n_train, avg(rating) AS mu FROM {source}),
    centred AS (SELECT *, rating - (SELECT mu FROM overall) AS x FROM {source}),
    by_item AS (
        SELECT item_id, count(*) AS n_item, avg(x) AS m0, sum(x) AS m_sum, m_sum / (n_item + {lams[0]}) AS m
        FROM centred GROUP BY item_id),
    by_user AS (
        SELECT user_id, count(*) AS n_user, avg(x - m0) AS u0,
               sum(x - {subtracted}) AS u_sum, u_sum / (n_user + {lams[1]}) AS u
        FROM centred JOIN by_item USING (item_id) GROUP BY user_id),
    by_item_year AS (
        SELECT item_id, year_rated, count(*) AS n_item_year, avg(x - m0 - u0) AS y0,
               sum(x - {subtracted} - u) AS y_sum, y_sum / (n_item_year + {lams[2]}) AS y
        FROM centred JOIN by_item USING (item_id) JOIN by_user USING (user_id) GROUP BY item_id, year_rated),
    by_user_genre AS (
        SELECT user_id, genres, count(*) AS n_user_genre, avg(x - m0 - u0 - y0) AS g0,
               sum(x - m - u - y) AS g_sum, g_sum / (n_user_genre + {lams[3]}) AS g
        FROM centred JOIN by_item USING (item_id) JOIN by_user USING (user_id)
             JOIN by_item_year USING (item_id, year_rated)
        WHERE genres IN (SELECT genres FROM centred GROUP BY genres HAVING count(*) >= {min_count})
        GROUP BY user_id, genres)"""


WITH_TABLES = f"WITH {TABLES}"
WITH_MODEL = f"WITH {TABLES}, {build_model_ctes()}"


def build_scoring_subquery(source: str) -> str:
    """Build a subquery that adds every bias (0 for unseen keys) and the final model's ``pred`` to feature rows."""
    bias_exprs = ", ".join(
        f"coalesce({bias}, 0) AS {bias}"
        for bias in ("m0", "u0", "y0", "g0", "m", "u", "y", "g")
    )
    return f"""(
        SELECT *, mu + m + u + y + g AS pred FROM (
            SELECT * REPLACE ({bias_exprs}), (SELECT mu FROM overall) AS mu
            FROM {source} LEFT JOIN by_item USING (item_id) LEFT JOIN by_user USING (user_id)
                 LEFT JOIN by_item_year USING (item_id, year_rated) LEFT JOIN by_user_genre USING (user_id, genres)))"""


def rmse(prediction: str = "pred") -> str:
    return f"sqrt(avg(pow({prediction} - rating, 2)))"


def union_all(queries: Sequence[str]) -> str:
    return " UNION ALL ".join(f"({query})" for query in queries)


def with_best_flag(scores_query: str, order_by: str) -> str:
    """Add a ``best`` flag to the first row by ``order_by`` whose ``rmse`` is within 1e-12 of the minimum."""
    return f"""
        SELECT * EXCLUDE (lowest), lowest AND row_number() OVER (PARTITION BY lowest ORDER BY {order_by}) = 1 AS best
        FROM (SELECT *, coalesce(rmse <= min(rmse) OVER () + 1e-12, false) AS lowest FROM ({scores_query}))"""


def build_shrinkage_sweep(term: str, holdout: str = "test") -> str:
    grid, prediction = SWEEPS[term]
    scores_query = f"""
        SELECT lam::INT AS lam, count(rating) AS n, {rmse(prediction)} AS rmse
        FROM {grid} grid(lam) LEFT JOIN {build_scoring_subquery(holdout)} ON true GROUP BY grid.lam"""
    return with_best_flag(scores_query, "lam")


def build_greedy_tuning_ctes() -> str:
    """Build a ``curve_<term>`` CTE per term using the best lambdas of earlier terms, then the tuned model's CTEs."""
    lams, curve_ctes = [0, 0, 0, 0], []
    for index, term in enumerate(SWEEPS):
        curve_ctes.append(
            f"curve_{term} AS MATERIALIZED (WITH {build_model_ctes(lams=lams)} {build_shrinkage_sweep(term)})"
        )
        lams[index] = f"(SELECT lam FROM curve_{term} WHERE best)"
    return ", ".join([*curve_ctes, build_model_ctes(lams=lams)])


def portable_hash(seed: int) -> str:
    return (
        f"md5(concat_ws(':', {seed}, user_id, item_id, ts, floor(2 * rating)::BIGINT))"
    )


def select_quantile_edges(source: str) -> str:
    return f"SELECT DISTINCT unnest(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1])) AS edge FROM {source}"


def drawn(source: str, percent: int, seed: int) -> str:
    """Build a stratified sampling query that adds each row's ``stratum`` and a ``selected`` flag."""
    order_by = f"{portable_hash(seed)}, rating"
    return f"""
        WITH edges AS ({select_quantile_edges(source)})
        SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY {order_by})
                  <= (count(*) OVER (PARTITION BY stratum) * {percent} + 99) // 100 AS selected
        FROM (SELECT *, greatest(0, (SELECT count(*) FROM edges WHERE edge < rating) - 1)::INT AS stratum
              FROM {source})"""


def repaired(sample_query: str, holdout_condition: str) -> str:
    """Build a query that adds ``stays``, true for holdout rows whose user and item both appear outside the holdout."""
    return f"""
        SELECT * EXCLUDE (stratum, selected),
               ({holdout_condition}) AND bool_or(NOT ({holdout_condition})) OVER (PARTITION BY user_id)
                            AND bool_or(NOT ({holdout_condition})) OVER (PARTITION BY item_id) AS stays
        FROM ({sample_query})"""


def build_three_way_split_ctes(source: str) -> str:
    """Build CTEs ending in ``splits``, which assigns each row to train, test or validation."""
    return f"""
    first_draw AS MATERIALIZED ({repaired(drawn(source, 10, 1), "selected")}),
    remainder AS (SELECT * EXCLUDE (stays) FROM first_draw WHERE NOT stays),
    second_draw AS ({repaired(drawn("remainder", 70, 28), "NOT selected")}),
    splits AS MATERIALIZED (
        SELECT * EXCLUDE (stays), 'validation' AS split FROM first_draw WHERE stays
        UNION ALL SELECT * EXCLUDE (stays), if(stays, 'test', 'train') FROM second_draw)"""


def number(expr: str, data_type: str = "BIGINT") -> str:
    """Build an expression that casts a string to ``data_type``, or null if not in the raw files' numeric format."""
    fraction = r"(\.[0-9]+)?" if data_type == "DOUBLE" else ""
    return f"CASE WHEN regexp_full_match({expr}, ' *-?[0-9]{{1,18}}{fraction} *') THEN trim({expr})::{data_type} END"


WITH_LINES = f"""
    WITH rating_fields AS (SELECT *, string_split(line, '::') AS f FROM rating_lines),
    typed_lines AS (
        SELECT delivery, line, len(f) AS n_fields, {number("f[1]")} AS user_id, {number("f[2]")} AS item_id,
               {number("f[3]", "DOUBLE")} AS rating, {number("f[4]")} AS ts
        FROM rating_fields),
    checked_lines AS (
        SELECT *, CASE WHEN n_fields <> 4 THEN 'field_count'
                       WHEN user_id IS NULL THEN 'user_id'
                       WHEN item_id IS NULL THEN 'item_id'
                       WHEN rating IS NULL OR rating NOT BETWEEN 0.5 AND 5 THEN 'rating'
                       WHEN ts IS NULL OR ts NOT BETWEEN 1 AND 2147483647 THEN 'ts' END AS reason
        FROM typed_lines),
    entry_fields AS (
        SELECT f[1] AS id_text, coalesce(f[2], '') AS title, coalesce(array_to_string(f[3:], '::'), '') AS genres
        FROM (SELECT string_split(line, '::') AS f FROM movie_lines)),
    entries AS (SELECT {number("id_text")} AS item_id, title, genres FROM entry_fields)"""
