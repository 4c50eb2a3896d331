"""A fitted additive model: the global mean rating plus one bias table per term."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, zeroifnull

from halfstar.errors import DataCheckError
from halfstar.functions.aggregates import shrunk_mean
from halfstar.functions.ratings import genre_key, to_utc_date, to_utc_year
from halfstar.models.gathering import gather, should_use_packets
from halfstar.models.terms import (
    ITEM,
    ITEM_YEAR,
    KEY_TYPES,
    TERMS,
    USER,
    USER_GENRE,
    Term,
)
from halfstar.operators.cleaning import with_genre_key
from halfstar.operators.lookup import HotKeys, flag_matches, lookup
from halfstar.session import create_local_dataframe


class FitMethod(StrEnum):
    """The method used to fit a model, which determines the residuals used to estimate a new user's bias."""

    ONE_PASS = "one_pass"
    SHRUNK_THROUGHOUT = "shrunk_throughout"
    JOINT = "joint"
    CUSTOM = "custom"


def column_types(term: Term) -> dict[str, str]:
    return {key: KEY_TYPES[key] for key in term.keys} | {
        "n": "bigint",
        "bias": "double",
    }


def table_schema(term: Term) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types(term).items())


@dataclass(frozen=True)
class BiasModel:
    """An additive rating model with one bias table per term.

    Each table has the term's key columns, ``n`` (the training row count for the estimate) and ``bias``. A model with
    custom terms stores their ``definitions`` in JSON form.
    """

    mean: float
    n_train: int
    min_genre_count: int
    shrinkage: Mapping[Term, float]
    tables: Mapping[Term, DataFrame]
    method: FitMethod = FitMethod.ONE_PASS
    definitions: Sequence[Mapping] = ()

    def table(self, term: Term) -> DataFrame:
        """Return the bias table for ``term``, or an empty table if the model does not include it."""
        if term in self.tables:
            return self.tables[term]
        return create_local_dataframe(
            next(iter(self.tables.values())).sparkSession, [], table_schema(term)
        )

    def predict(
        self,
        df: DataFrame,
        catalogue: DataFrame | None = None,
        with_counts: bool = False,
    ) -> DataFrame:
        """Add a ``pred`` column to a DataFrame with ``user_id, item_id, ts``, preserving every row.

        Also adds ``b_<term>`` for each term and the flags ``cold_user`` and ``cold_item``. Null or unseen keys get a
        bias of 0, so ``pred`` is never null; it is not clipped to the rating scale. Genres come from ``catalogue`` if
        given, otherwise from the ``genres`` column of ``df``. ``with_counts`` also adds ``n_<term>``, the training row
        count for each bias.
        """
        keys = {key for term in self.tables for key in term.keys}
        date_columns = {"year_rated": to_utc_year(), "rated_on": to_utc_date()}
        scored = df.withColumns(
            {key: value for key, value in date_columns.items() if key in keys}
        )
        hot_keys = HotKeys(scored.drop("genres"))
        scored = scored.withColumnRenamed("genres", "_own_genres")
        if "genres" in keys:
            if catalogue is not None:
                scored = with_genre_key(scored, catalogue, hot_keys)
            elif "genres" in df.columns:
                scored = scored.withColumn("genres", genre_key("_own_genres"))
            else:
                raise ValueError(
                    "this model needs a catalogue, or rows with a genres column"
                )

        for term, table in self.tables.items():
            value_exprs = [
                f"bias AS _{term.name}",
                *[f"n AS _n_{term.name}"] * with_counts,
            ]
            scored = lookup(
                scored, table.selectExpr(*term.keys, *value_exprs), term.keys, hot_keys
            )
        counts = {
            f"n_{term.name}": f"coalesce(_n_{term.name}, 0)"
            for term in self.tables
            if with_counts
        }
        biases = {
            f"b_{term.name}": f"coalesce(_{term.name}, 0D)" for term in self.tables
        }
        cold_start_flags = {
            f"cold_{term.name}": f"_{term.name} IS NULL"
            for term in (USER, ITEM)
            if term in self.tables
        }
        exprs = {
            **biases,
            "pred": " + ".join([f"{self.mean!r}D", *biases.values()]),
            **cold_start_flags,
            **counts,
        }
        restored = scored.drop("genres").withColumnRenamed("_own_genres", "genres")
        return restored.select(
            *df.drop(*exprs).columns,
            *[expr(f"{sql} AS {name}") for name, sql in exprs.items()],
        )

    def evaluate(
        self,
        ratings: DataFrame,
        catalogue: DataFrame | None = None,
        with_counts: bool = False,
    ) -> DataFrame:
        """Like ``predict``, but return only ``rating``, ``pred`` and any counts. Shuffles far less for large models."""
        count_columns = {term: [f"n_{term.name}"] * with_counts for term in self.tables}
        columns = [
            "rating",
            "pred",
            *(name for names in count_columns.values() for name in names),
        ]
        supported_terms = set(TERMS) - ({USER_GENRE} if catalogue is None else set())
        if not (
            self.tables
            and self.tables.keys() <= supported_terms
            and should_use_packets(ratings, self.n_train)
        ):
            return self.predict(ratings, catalogue, with_counts).select(columns)
        tables = {
            term: table.select(
                *term.keys,
                "bias",
                *[col("n").alias(name) for name in count_columns[term]],
            )
            for term, table in self.tables.items()
        }
        with_biases = gather(
            ratings, tables, catalogue if USER_GENRE in tables else None, self.n_train
        )
        return with_biases.withColumn("pred", col("bias") + self.mean).select(columns)

    def new_user_biases(self, ratings: DataFrame) -> DataFrame:
        """Compute user table rows for the unseen users in valid ``ratings``, without refitting anything else."""
        hot_keys = HotKeys(
            ratings.select("user_id", "item_id", to_utc_year().alias("year_rated"))
        )
        new_user_ratings = flag_matches(
            ratings, self.table(USER), USER.keys, "_known", hot_keys
        ).where("NOT _known")
        return (
            self.user_residuals(new_user_ratings, hot_keys)
            .groupBy("user_id")
            .agg(
                count("*").alias("n"),
                shrunk_mean(col("residual"), self.shrinkage[USER]).alias("bias"),
            )
        )

    def user_residuals(
        self, ratings: DataFrame, hot_keys: HotKeys | None = None
    ) -> DataFrame:
        """Return ``user_id`` and ``residual`` for each valid rating. A user's bias is their shrunk mean residual.

        Subtracts the same biases as the original fit did for existing users: the unshrunk item bias (recovered from
        the shrunk one), the shrunk item bias, or for a joint model the item and item-year biases. Raises
        ``DataCheckError`` for a model with custom terms.
        """
        if self.method == FitMethod.CUSTOM:
            raise DataCheckError(
                "users cannot be folded into a model of custom terms; fit it again instead"
            )
        df = ratings.select(
            "user_id", "item_id", "rating", to_utc_year().alias("year_rated")
        )
        hot_keys = hot_keys or HotKeys(df)
        shrinkage_to_undo = (
            self.shrinkage[ITEM] if self.method == FitMethod.ONE_PASS else 0
        )
        item_biases = {ITEM: col("bias") * (col("n") + shrinkage_to_undo) / col("n")}
        if self.method == FitMethod.JOINT:
            item_biases[ITEM_YEAR] = col("bias")
        residual = col("rating") - self.mean
        for term, bias in item_biases.items():
            df = lookup(
                df,
                self.table(term).select(*term.keys, bias.alias(f"b_{term.name}")),
                term.keys,
                hot_keys,
            )
            residual -= zeroifnull(f"b_{term.name}")
        return df.select("user_id", residual.alias("residual"))

    def to_frame(self, include_mean: bool = True) -> DataFrame:
        """Union all estimates into one DataFrame of ``term``, every key column (null if unused) and ``n, bias``."""
        tables = {term.name: table for term, table in self.tables.items()}
        used_keys = {key for term in (*TERMS, *self.tables) for key in term.keys}
        key_types = {key: dtype for key, dtype in KEY_TYPES.items() if key in used_keys}
        if include_mean:
            spark = next(iter(tables.values())).sparkSession
            tables["mean"] = create_local_dataframe(
                spark, [(self.n_train, self.mean)], "n bigint, bias double"
            )

        def align_schema(name: str, table: DataFrame) -> DataFrame:
            keys = [
                key if key in table.columns else f"CAST(NULL AS {dtype}) {key}"
                for key, dtype in key_types.items()
            ]
            return table.selectExpr(f"'{name}' AS term", *keys, "n", "bias")

        return reduce(
            DataFrame.unionByName,
            [align_schema(name, table) for name, table in tables.items()],
        )
