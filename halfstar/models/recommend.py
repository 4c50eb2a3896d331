"""Exact top-k recommendations per user, without scoring every user against every item.

For one user, predictions within a genre string differ only by a user-independent item score. Each genre's items are
therefore sorted once and split into *pages* (``shelf`` in column and constant names), and a bitmask records which items
on a page a user has rated. The algorithm has four steps:

1. Select the few pages that can hold a user's top ``k``: the first pages of each genre they have rated in, later pages
   where those have too few unrated items, and the first pages of the top ``k`` other genres.
2. Score the best unrated item on each candidate page and keep the top ``k`` pages, including ties.
3. Score and rank the items on those pages. The page ranked ``j`` can supply at most ``k + 1 - j`` items.
4. Add *tie candidates* to the final ranking. Predictions that agree to nine decimals tie and are ordered by id, so in
   rare cases a candidate loses to an item with a slightly lower score and a smaller id.

The cost is linear in ratings, items and users. Only ratings that can affect the result are shuffled: those of items on
a first page, and those of the few users whose search reaches later pages.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    explode,
    expr,
    floor,
    inline,
    lit,
    min_by,
    nth_value,
    sequence,
    struct,
    when,
    zeroifnull,
)

from halfstar.errors import DataCheckError
from halfstar.functions.ratings import genre_key
from halfstar.models.bias_model import BiasModel
from halfstar.models.terms import ITEM, ITEM_YEAR, TERMS, USER, USER_GENRE
from halfstar.operators.lookup import HotKeys, lookup, split_by_possible_match, sized
from halfstar.operators.ranking import best_first, number_rows
from halfstar.session import get_shuffle_partitions
from halfstar.sources.scratch import materialize

# Items per page. Each takes one bit, and adding 1 to a full mask must not overflow a bigint.
SHELF_SIZE = 62

# Nearly every user has enough unrated genres among this many top-ranked genres.
NEAR_GENRES = 100

# A user's top genres are generated in blocks of this size, so they can be spread across tasks.
GENRE_BLOCK = 1024

# Scores further apart than this cannot give predictions that agree to nine decimals.
TIE_WIDTH = 1.001e-9

# Numeric columns describing a genre: its rank, the position of its first item, and its item count.
GENRE = ["genre_rank", "start", "size"]
SHELF_KEY = ["user_id", "genre_rank", "tier"]


def recommend(
    model: BiasModel,
    ratings: DataFrame,
    catalogue: DataFrame,
    k: int = 10,
    year: int | None = None,
) -> DataFrame:
    """Return the top ``k`` catalogue items for each of the model's users, excluding items in their ``ratings``.

    Returns ``user_id, rank, item_id, pred``. Predictions are for ``year``, which defaults to the last training year.
    Any of the four standard terms that the model lacks counts as 0; a model with other terms is rejected.
    """
    if k < 1:
        raise ValueError(f"k must be 1 or more, not {k}")
    if not model.tables.keys() <= set(TERMS):
        raise DataCheckError(
            "recommendations need a model whose terms are among the four standard ones"
        )
    items, genres = _sort_catalogue(model, catalogue, year)
    first_pages = _first_page_masks(model, ratings, items, genres)
    candidate_pages = materialize(
        _offered_shelves(first_pages, ratings, items, model.table(USER), genres, k)
    )
    hot_keys = HotKeys(candidate_pages.select("user_id", "position"))

    page_heads = lookup(
        candidate_pages,
        _at_positions(items.select("position", "score"), candidate_pages),
        ["position"],
        hot_keys,
    )
    page_heads = lookup(
        page_heads, model.table(USER).select("user_id", "bias"), USER.keys, hot_keys
    ).dropna(subset="bias")
    pred = (col("bias") + col("taste") + model.mean + col("score")).alias("pred")
    page_rank = F.rank().over(
        Window.partitionBy("user_id").orderBy(best_first("pred", "position")[0])
    )
    ranked_pages = (
        page_heads.select("*", pred)
        .withColumn("place", page_rank)
        .where(col("place") <= k)
    )
    top_pages = materialize(ranked_pages.drop("score", "pred"))

    last_slot = expr(f"least(length, {k} + 1 - place + bit_count(taken)) - 1").cast(
        "int"
    )
    slots = top_pages.withColumn("slot", explode(sequence(lit(0), last_slot)))
    unrated = slots.where("getbit(taken, slot) = 0").selectExpr(
        "user_id", "bias", "taste", "shelf + slot AS position"
    )
    item_scores = _at_positions(items.select("position", "item_id", "score"), unrated)
    candidates = lookup(unrated, item_scores, ["position"]).select(
        "user_id", "item_id", pred
    )

    near_ties = _find_near_ties(items)
    if (
        not near_ties.isEmpty()
        and not (
            tie_candidates := _find_tie_candidates(near_ties, top_pages, items)
        ).isEmpty()
    ):
        pairs = materialize(
            unrated.drop("taste").join(sized(tie_candidates), "position")
        )
        page_masks = first_pages.unionByName(
            _later_page_masks(ratings, items, pairs), allowMissingColumns=True
        )
        unrated_ties = _filter_unrated(
            pairs, materialize(split_by_possible_match(page_masks, pairs, "user_id")[0])
        )
        candidates = candidates.unionByName(
            unrated_ties.select("user_id", "item_id", pred)
        )
    # A tie candidate may already be a candidate. Duplicates share a dense rank, so deduplication can follow the limit.
    rank = dense_rank().over(
        Window.partitionBy("user_id").orderBy(*best_first("pred", "item_id"))
    )
    return (
        candidates.select("user_id", rank.alias("rank"), "item_id", "pred")
        .where(col("rank") <= k)
        .distinct()
    )


def _sort_catalogue(
    model: BiasModel, catalogue: DataFrame, year: int | None
) -> tuple[DataFrame, DataFrame]:
    """Sort the catalogue by genre and score, and return the item and genre tables.

    Each item has a global ``position``, a page index (``tier``), an offset in the page (``slot``) and its genre's
    columns. A genre's ``top`` is the score of its first item.
    """
    item_years = model.table(ITEM_YEAR)
    target_year = (
        item_years.agg(F.max("year_rated")).scalar() if year is None else lit(year)
    )
    year_biases = item_years.where(col("year_rated") == target_year).selectExpr(
        "item_id", "bias AS year_bias"
    )
    scored = (
        catalogue.join(model.table(ITEM), "item_id", "left")
        .join(year_biases, "item_id", "left")
        .select(
            "item_id",
            genre_key().alias("genres"),
            expr("coalesce(bias, 0) + coalesce(year_bias, 0) AS score"),
        )
    )
    order = [desc("score"), asc("item_id")]
    n_items = catalogue.count()
    items = number_rows(scored, ["genres", *order], "position", n_items)
    genres = items.groupBy("genres").agg(
        F.min("position").alias("start"),
        count("*").alias("size"),
        min_by("score", "position").alias("score"),
        min_by("item_id", "position").alias("item_id"),
    )
    genres = number_rows(genres, order, "genre_rank", n_items).select(
        "genres", *GENRE, col("score").alias("top")
    )
    page_cols = [
        f"(position - start) div {SHELF_SIZE} AS tier",
        f"int((position - start) % {SHELF_SIZE}) AS slot",
    ]
    return (
        materialize(
            lookup(items, genres.drop("top"), ["genres"])
            .drop("genres")
            .selectExpr("*", *page_cols)
        ),
        genres,
    )


def _at_positions(items: DataFrame, positions: DataFrame) -> DataFrame:
    """Filter items to the given positions. Users mostly share the same few, so the result can usually be broadcast."""
    return materialize(
        items.join(positions.select("position").distinct(), "position", "semi")
    )


def _rated_slots(ratings: DataFrame, items: DataFrame) -> DataFrame:
    """Return the user, the page and the item's bit (``taken``) for each rating of one of the ``items``."""
    rated = lookup(
        ratings.select("user_id", "item_id"),
        items.drop("position", "score"),
        ["item_id"],
    ).dropna()
    return rated.selectExpr("user_id", *GENRE, "tier", "shiftleft(1L, slot) AS taken")


def _later_page_masks(
    ratings: DataFrame, items: DataFrame, users: DataFrame
) -> DataFrame:
    """Build the ``taken`` bitmask for each later page with ratings by the ``users``. May include a few extra users."""
    rated = _rated_slots(
        split_by_possible_match(ratings.select("user_id", "item_id"), users, "user_id")[
            0
        ],
        items.where("tier > 0"),
    )
    return materialize(
        rated.groupBy("user_id", *GENRE, "tier").agg(bit_or("taken").alias("taken"))
    )


def _first_page_masks(
    model: BiasModel, ratings: DataFrame, items: DataFrame, genres: DataFrame
) -> DataFrame:
    """Return the first-page bitmask (``taken``) and genre bias (``taste``) per user and genre, where either exists."""
    page_items = materialize(items.where("tier = 0"))
    rated = _rated_slots(
        split_by_possible_match(
            ratings.select("user_id", "item_id"), page_items, "item_id"
        )[0],
        page_items,
    )
    genre_biases = lookup(
        model.table(USER_GENRE), genres.drop("top"), ["genres"]
    ).dropna()
    return materialize(
        rated.selectExpr("*", "NULL AS taste")
        .unionByName(
            genre_biases.selectExpr(
                "user_id", *GENRE, "0 AS tier", "0 AS taken", "bias AS taste"
            )
        )
        .groupBy("user_id", *GENRE, "tier")
        .agg(bit_or("taken").alias("taken"), F.max("taste").alias("taste"))
    )


def _offered_shelves(
    fronts: DataFrame,
    ratings: DataFrame,
    items: DataFrame,
    users: DataFrame,
    genres: DataFrame,
    k: int,
) -> DataFrame:
    """Select each user's candidate pages (step 1), given the first-page masks in ``fronts``.

    Returns ``user_id``, ``shelf`` (the page's start position), ``length``, ``taken``, ``taste`` and the ``position``
    of the best unrated item.
    """
    n_pages = math.ceil(k / SHELF_SIZE)
    top_genres = _top_genres_per_user(fronts, users, genres, k).selectExpr(
        "*", "0 AS tier", "0 AS taken", "NULL AS taste"
    )
    too_few_unrated = bit_count("taken") > SHELF_SIZE - k

    # If a first page has too few unrated items, search as far as the unrated pages that follow each page with ratings.
    genre_biases = materialize(
        fronts.where(too_few_unrated).select(
            "user_id", "genre_rank", zeroifnull("taste").alias("taste")
        )
    )
    later_pages = lookup(
        _later_page_masks(ratings, items, users if n_pages > 1 else genre_biases),
        genre_biases,
        ["user_id", "genre_rank"],
    )
    lookahead = when(too_few_unrated | (col("tier") > 0), n_pages).otherwise(0)

    page_start = f"start + (tier + step) * {SHELF_SIZE} AS shelf"
    page_length = f"least(size - (tier + step) * {SHELF_SIZE}, {SHELF_SIZE}) AS length"
    candidate_pages = (
        fronts.unionByName(top_genres)
        .unionByName(later_pages if n_pages > 1 else later_pages.dropna(subset="taste"))
        .withColumn("step", explode(sequence(lit(0), lookahead)))
        .withColumn("block", expr(f"genre_rank div {GENRE_BLOCK}"))
        .selectExpr(
            "user_id",
            "block",
            page_start,
            page_length,
            "if(step = 0, taken, 0) AS taken",
            "taste",
        )
        .repartition("user_id", "block")
        .groupBy("user_id", "block", "shelf", "length")
        .agg(bit_or("taken").alias("taken"), zeroifnull(F.max("taste")).alias("taste"))
        .withColumn("position", expr("shelf + bit_count(taken & ~(taken + 1))"))
        .where("position < shelf + length")
    )
    return _prune_candidates(candidate_pages, genres, k).drop("block")


def _prune_candidates(
    candidate_pages: DataFrame, genres: DataFrame, k: int
) -> DataFrame:
    """Drop a first page if its top item scores clearly below ``k`` other genres' top items the user has not rated."""
    with_top_scores = lookup(
        candidate_pages, genres.selectExpr("start AS shelf", "top"), ["shelf"]
    )
    with_bounds = with_top_scores.withColumn("at_most", col("taste") + col("top"))
    exact_score = when(col("position") == col("shelf"), col("at_most"))
    window = Window.partitionBy("user_id", "block").orderBy(exact_score.desc())
    cutoff = nth_value(exact_score, k).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    flagged = with_bounds.withColumn("behind", cutoff - col("at_most") > 2 * TIE_WIDTH)
    return flagged.where("behind IS NOT TRUE").select(candidate_pages.columns)


def _top_genres_per_user(
    fronts: DataFrame, users: DataFrame, genres: DataFrame, k: int
) -> DataFrame:
    """Select enough top genres per user to include ``k`` with no user-genre bias and no first-page ratings."""
    near_count = f"count_if(genre_rank <= {NEAR_GENRES})"
    blocks = (
        fronts.select("user_id", "genre_rank")
        .unionByName(users.select("user_id"), allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            expr(
                f"{k} + if({k} + {near_count} <= {NEAR_GENRES}, {near_count}, count(genre_rank)) AS wanted"
            )
        )
        .selectExpr("*", f"explode(sequence(1L, wanted, {GENRE_BLOCK})) AS block")
        .repartition(get_shuffle_partitions(users.sparkSession), "user_id", "block")
    )
    block_end = f"least(wanted, block + {GENRE_BLOCK - 1})"
    ranks = blocks.selectExpr(
        "user_id", f"explode(sequence(block, {block_end})) AS genre_rank"
    )
    return lookup(ranks, genres.select(GENRE), ["genre_rank"]).dropna()


def _find_near_ties(items: DataFrame) -> DataFrame:
    """Pair each score (``its_score``) with any slightly lower ``score`` of an item with a smaller id. Usually empty.

    Only distinct scores in the same or adjacent buckets are joined, so many equal scores collapse to one row.
    """
    bucket = floor(col("score") / TIE_WIDTH)
    scores = items.groupBy("score").agg(
        F.min("item_id").alias("least_id"), F.max("item_id").alias("greatest_id")
    )
    probe_buckets = explode(array(bucket, bucket - 1)).alias("cell")
    higher_scores = scores.select(
        col("score").alias("its_score"), "greatest_id", probe_buckets
    )
    pairs = higher_scores.join(
        scores.select("score", "least_id", bucket.alias("cell")), "cell"
    )
    is_near_tie = f"score < its_score AND its_score - score <= {TIE_WIDTH}D AND least_id < greatest_id"
    return materialize(pairs.where(is_near_tie).select("its_score", "score"))


def _find_tie_candidates(
    near_ties: DataFrame, top_pages: DataFrame, items: DataFrame
) -> DataFrame:
    """Find the ``items`` that could win a tie-break against each ``position`` on any user's top pages (step 4)."""
    pages = top_pages.select("shelf", "length").distinct()
    positions = pages.selectExpr(
        "explode(sequence(shelf, shelf + length - 1)) AS position"
    )
    item_scores = items.selectExpr(
        "position", "item_id AS its_id", "score AS its_score"
    )
    by_score = (
        item_scores.join(positions, "position", "semi")
        .join(sized(near_ties), "its_score")
        .groupBy("score")
    )
    higher_scored = materialize(
        by_score.agg(collect_list(struct("position", "its_id")).alias("ahead"))
    )
    pairs = lookup(items.drop("position"), higher_scored, ["score"]).select(
        "*", inline("ahead")
    )
    return materialize(pairs.where("item_id < its_id").select(items.columns))


def _filter_unrated(pairs: DataFrame, page_masks: DataFrame) -> DataFrame:
    """Keep the unrated user-item pairs and add the user's bias for the item's genre (``taste``)."""
    unrated = lookup(pairs, page_masks.select(*SHELF_KEY, "taken"), SHELF_KEY).where(
        "getbit(coalesce(taken, 0), slot) = 0"
    )
    genre_biases = page_masks.where("tier = 0").select("user_id", "genre_rank", "taste")
    return lookup(unrated, genre_biases, ["user_id", "genre_rank"]).fillna(0, "taste")
