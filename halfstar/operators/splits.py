"""Reproducible train, test and validation splits of valid ratings.

Stratified sampling takes an exact quota from each rating quartile, ordered by a seeded hash of the row, so the result
does not depend on input order or partitioning. Holdout rows are then moved to the training set if their user or item
would otherwise be unseen by the model.
"""

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    broadcast,
    call_function,
    col,
    concat_ws,
    conv,
    count,
    count_distinct,
    expr,
    floor,
    get,
    greatest,
    lit,
    md5,
    pmod,
    posexplode,
    shiftright,
    sign,
    substring,
    when,
    width_bucket,
    xxhash64,
)

from halfstar.errors import DataCheckError
from halfstar.functions.ratings import HIGHEST_RATING, LOWEST_RATING, RATING_COLUMNS
from halfstar.operators.lookup import HotKeys, flag_matches
from halfstar.operators.ranking import (
    exact_quantiles,
    number_rows,
    quantiles_from_buckets,
)
from halfstar.sources.scratch import materialize

QUARTILES = (0.0, 0.25, 0.5, 0.75, 1.0)
ID_COLUMNS = ("user_id", "item_id")

# Number of leading hash bits that determine a row's bucket: two hex digits, or 256 buckets per stratum.
BUCKET_BITS = 8

# Number of histogram bins over the rating scale, enough to separate tenth-star and quarter-star ratings.
RATING_BANDS = 128


def portable_hash(seed: int) -> Column:
    """Return the hex MD5 of ``seed:user_id:item_id:ts:floor(2 * rating)``, which any SQL engine can reproduce."""
    return md5(
        concat_ws(":", lit(seed), "user_id", "item_id", "ts", floor(col("rating") * 2))
    )


@dataclass(frozen=True)
class SampleSpec:
    """Settings for a stratified sample of ``percent`` of each stratum, rounded up.

    A ``portable`` sample orders rows by ``portable_hash``. Otherwise it uses ``xxhash64``, which is equally
    reproducible within Spark and much cheaper.
    """

    percent: int
    seed: int
    portable: bool = True

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError(f"percent must be from 1 to 100, not {self.percent}")

    @property
    def bucket_column(self) -> str:
        return f"_bucket_{self.seed}_{self.portable}".replace("-", "minus")

    def row_hash(self) -> Column:
        return (
            portable_hash(self.seed)
            if self.portable
            else xxhash64(lit(self.seed), *RATING_COLUMNS)
        )

    def bucket(self, ratings: DataFrame) -> Column:
        """Return a bucket id monotonic in ``row_hash``, reusing the ``materialize_sample_buckets`` column if present."""
        if self.bucket_column in ratings.columns:
            return col(self.bucket_column)
        if self.portable:
            return conv(substring(self.row_hash(), 1, BUCKET_BITS // 4), 16, 10).cast(
                "int"
            )
        return shiftright(self.row_hash(), 64 - BUCKET_BITS).cast("int")


@dataclass(frozen=True)
class SplitSettings:
    """Validation is sampled first, then train from the remainder: about 63/27/10 train/test/validation by default."""

    validation: SampleSpec = SampleSpec(percent=10, seed=1)
    train: SampleSpec = SampleSpec(percent=70, seed=28)


def quartile_breaks(ratings: DataFrame) -> list[float]:
    """Return the distinct quartile edges of the ratings, from the minimum to the maximum."""
    return sorted(
        set(
            exact_quantiles(
                ratings, "rating", QUARTILES, (LOWEST_RATING, HIGHEST_RATING)
            )
        )
    )


def stratum_of(edges: Sequence[float]) -> Column:
    """Return the index of the right-closed interval that contains each rating; the first includes the minimum."""
    return sum(((col("rating") > edge).cast("int") for edge in edges[1:-1]), lit(0))


def quota(size: Column, percent: int) -> Column:
    """Compute ``ceil(size * percent / 100)`` with integers, since floating point rounds 7% of 100 rows up to 8."""
    return call_function("div", size * percent + 99, lit(100))


def describe_strata(ratings: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Return each non-empty stratum's bounds and row count, with its sample sizes in ``quota_<percent>`` columns."""
    edges = quartile_breaks(ratings)
    edges_array = lit(edges + edges[-1:]).cast("array<double>")
    sizes_df = (
        ratings.withColumn("stratum", stratum_of(edges))
        .groupBy("stratum")
        .agg(count("*").alias("n"))
    )
    return sizes_df.select(
        "stratum",
        get(edges_array, "stratum").alias("lo"),
        get(edges_array, col("stratum") + 1).alias("hi"),
        "n",
        *[quota(col("n"), percent).alias(f"quota_{percent}") for percent in percents],
    )


def materialize_sample_buckets(
    ratings: DataFrame, specs: Sequence[SampleSpec]
) -> DataFrame:
    """Materialize the ratings with a bucket column per sample, so that later scans do not rehash the rows."""
    return materialize(
        ratings.withColumns(
            {spec.bucket_column: spec.bucket(ratings) for spec in specs}
        )
    )


class Strata(NamedTuple):
    """The rating quartile edges (``breaks``) and each stratum's row count per hash bucket (``sizes``) for a sample."""

    breaks: list[float]
    sizes: dict[int, Counter]

    @property
    def n_rows(self) -> int:
        return sum(map(Counter.total, self.sizes.values()))


class _Cutoff(NamedTuple):
    """The ``bucket`` in which a stratum reaches its quota, its row count ``n``, and the ``surplus`` over the quota."""

    stratum: int
    bucket: int
    n: int
    surplus: int


def flag_stratified_sample(
    ratings: DataFrame,
    spec: SampleSpec,
    store: bool = False,
    strata: Strata | None = None,
) -> DataFrame:
    """Add ``stratum`` and a ``selected`` flag that is true for exactly the sample's quota of each stratum.

    This avoids a full sort. Row counts per hash bucket identify the cutoff bucket where each stratum reaches its quota.
    Earlier buckets are fully selected and later ones excluded, so only one bucket in 256 has to be ranked. With
    ``store``, rows are materialized partitioned by their side of the cutoff, which enables partition pruning.
    Pass precomputed ``strata`` to skip the counting step.
    """
    bucket = spec.bucket(ratings)
    edges, sizes = strata or count_strata(ratings, spec)
    df = ratings.withColumn("stratum", stratum_of(edges))
    cutoffs = [
        _find_cutoff(stratum, sizes[stratum], spec.percent) for stratum in sorted(sizes)
    ]
    if not cutoffs:
        return df.withColumn("selected", lit(False))

    cutoff_bucket = _value_for_stratum(
        {cutoff.stratum: cutoff.bucket for cutoff in cutoffs}
    )
    df = df.withColumn("draw_side", sign(bucket - cutoff_bucket).cast("int")).drop(
        spec.bucket_column
    )
    if store:
        df = materialize(df, partition_by=["draw_side"])
    non_cutoff_df = df.where("draw_side != 0").withColumn(
        "selected", col("draw_side") < 0
    )

    end_positions = list(accumulate(cutoff.n for cutoff in cutoffs))
    last_position = _value_for_stratum(
        {
            cutoff.stratum: end - cutoff.surplus
            for cutoff, end in zip(cutoffs, end_positions)
        }
    )
    order_by = ["stratum", spec.row_hash(), "rating", "user_id", "item_id", "ts"]
    ranked_df = number_rows(
        df.where("draw_side = 0"), order_by, "_position", known_size=end_positions[-1]
    )
    cutoff_df = ranked_df.withColumn(
        "selected", col("_position") <= last_position
    ).drop("_position")
    return non_cutoff_df.unionByName(cutoff_df).drop("draw_side")


def count_strata(ratings: DataFrame, spec: SampleSpec) -> Strata:
    """Compute the quartile edges and each stratum's row count per hash bucket.

    Both come from a single scan that counts rows by rating bin and hash bucket. Further scans are needed only if the
    ratings are so fine-grained that a quartile edge falls inside a bin.
    """

    def count_by_bin(rating_bin: Column) -> list[Row]:
        grouped = ratings.groupBy(
            rating_bin.alias("band"), spec.bucket(ratings).alias("bucket")
        )
        return sorted(
            grouped.agg(
                expr("count(*) n"), expr("min(rating) lo"), expr("max(rating) hi")
            ).collect()
        )

    histogram = count_by_bin(
        width_bucket("rating", lit(LOWEST_RATING), lit(HIGHEST_RATING), RATING_BANDS)
    )
    bins = [list(rows) for _, rows in groupby(histogram, lambda row: row.band)]
    bin_stats = [
        (sum(r.n for r in rows), min(r.lo for r in rows), max(r.hi for r in rows))
        for rows in bins
    ]
    edges = sorted(
        set(
            quantiles_from_buckets(
                ratings.selectExpr("rating AS value"), bin_stats, QUARTILES
            )
        )
    )
    if any(lo <= edge < hi for _, lo, hi in bin_stats for edge in edges[1:-1]):
        histogram = count_by_bin(stratum_of(edges))
    sizes = defaultdict(Counter)
    for row in histogram:
        sizes[bisect_left(edges[1:-1], row.lo)][row.bucket] += row.n
    return Strata(edges, sizes)


def _find_cutoff(stratum: int, sizes: Counter, percent: int) -> _Cutoff:
    buckets = sorted(sizes)
    sample_size = -(-sizes.total() * percent // 100)
    cumulative_sizes = list(accumulate(sizes[bucket] for bucket in buckets))
    index = bisect_left(cumulative_sizes, sample_size)
    return _Cutoff(
        stratum,
        buckets[index],
        sizes[buckets[index]],
        cumulative_sizes[index] - sample_size,
    )


def _value_for_stratum(values: dict[int, int]) -> Column:
    return expr(
        f"CASE stratum {' '.join(f'WHEN {stratum} THEN {value}' for stratum, value in values.items())} END"
    )


def _id_counts(ratings: DataFrame, held_out: Column) -> DataFrame:
    """Return each user's and item's ``kind`` (index in ``ID_COLUMNS``), ``id``, row count ``n`` and ``unseen`` flag."""
    ids_df = ratings.select(
        held_out.alias("held_out"), posexplode(array(*ID_COLUMNS)).alias("kind", "id")
    )
    return ids_df.groupBy("kind", "id").agg(
        count("*").alias("n"), bool_and("held_out").alias("unseen")
    )


def flag_unseen(ratings: DataFrame, held_out: Column) -> DataFrame:
    """Return the holdout rows with an ``unseen`` flag, which is true if the user or item has no training row.

    Only the unseen ids are joined back. They are far fewer than the known ids, and the training rows are not shuffled.
    """
    unseen_ids_df = materialize(
        _id_counts(ratings, held_out).where("unseen").select("kind", "id")
    )
    holdout_df = ratings.where(held_out)
    hot_keys = HotKeys(holdout_df)
    for kind, key in enumerate(ID_COLUMNS):
        keys_df = unseen_ids_df.where(col("kind") == kind).withColumnRenamed("id", key)
        holdout_df = flag_matches(
            holdout_df, keys_df, [key], f"_unseen_{key}", hot_keys
        )
    return holdout_df.select(
        *ratings.columns,
        greatest(*[f"_unseen_{key}" for key in ID_COLUMNS]).alias("unseen"),
    )


def repair_holdout(ratings: DataFrame, held_out: Column) -> tuple[DataFrame, DataFrame]:
    """Split ratings into ``(train, holdout)``, moving holdout rows with an unseen user or item to the training set."""
    flagged_df = materialize(flag_unseen(ratings, held_out))
    unseen_df = flagged_df.where("unseen").drop("unseen")
    holdout_df = flagged_df.where("NOT unseen").drop("unseen")
    return ratings.where(~held_out).unionByName(unseen_df), holdout_df


def three_way_split(
    ratings: DataFrame,
    settings: SplitSettings = SplitSettings(),
    strata: Strata | None = None,
) -> DataFrame:
    """Add ``split``: ``train``, ``test`` or ``validation``. Every holdout user and item occurs in ``train``."""
    df = ratings.withColumn(
        settings.train.bucket_column, settings.train.bucket(ratings)
    )
    is_selected = col("selected")
    flagged_df = flag_stratified_sample(
        df, settings.validation, store=True, strata=strata
    )
    remaining_df, validation_df = repair_holdout(flagged_df, held_out=is_selected)
    flagged_df = flag_stratified_sample(
        remaining_df.drop("selected"), settings.train, store=True
    )
    test_df = flag_unseen(flagged_df, held_out=~is_selected).withColumn(
        "split", expr("if(unseen, 'train', 'test')")
    )
    train_df = flagged_df.where(is_selected).select(ratings.columns)
    train_validation_df = label_splits(
        train=train_df, validation=validation_df.select(ratings.columns)
    )
    return train_validation_df.unionByName(test_df.select(train_validation_df.columns))


def label_splits(**parts: DataFrame) -> DataFrame:
    """Union the DataFrames, keeping duplicates, with each one's name in a ``split`` column."""
    return reduce(
        DataFrame.unionByName,
        [df.withColumn("split", lit(name)) for name, df in parts.items()],
    )


def check_splits(splits: DataFrame, expected_rows: int) -> None:
    """Raise ``DataCheckError`` if rows were lost or added, or if a holdout user or item is missing from ``train``."""
    n_id_occurrences, n_unseen = (
        _id_counts(splits, col("split") != "train")
        .selectExpr("sum(n)", "count_if(unseen)")
        .first()
    )
    n_rows = (n_id_occurrences or 0) // len(ID_COLUMNS)
    if n_rows != expected_rows:
        raise DataCheckError(
            f"the splits hold {n_rows} rows, but their input has {expected_rows}"
        )
    if n_unseen:
        raise DataCheckError(f"{n_unseen} holdout users or items have no training row")


def split_balance(splits: DataFrame) -> DataFrame:
    """Return row, user and item counts per split and rating value, with each value's share of its split."""
    counts_df = splits.groupBy("split", "rating").agg(
        count("*").alias("n_rows"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("item_id").alias("n_items"),
    )
    counts_df = materialize(counts_df)
    split_sizes_df = broadcast(
        counts_df.groupBy("split").agg(F.sum("n_rows").alias("size"))
    )
    return (
        counts_df.join(split_sizes_df, "split")
        .withColumn("share", col("n_rows") / col("size"))
        .drop("size")
    )


def stable_split(
    ratings: DataFrame, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Assign ``split`` from each row's hash alone, so that assignments stay stable as the table grows.

    This takes one scan and no shuffle, but the proportions are approximate and unseen ids are not moved to ``train``.
    """
    bucket = pmod(xxhash64(lit(settings.validation.seed), *RATING_COLUMNS), 100 * 100)
    validation_buckets = settings.validation.percent * 100
    train_buckets = (100 - settings.validation.percent) * settings.train.percent
    split = when(bucket < validation_buckets, "validation").when(
        bucket < validation_buckets + train_buckets, "train"
    )
    return ratings.withColumn("split", split.otherwise("test"))
