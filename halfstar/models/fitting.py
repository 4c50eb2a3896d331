"""Fit biases from residual sums.

A key's count and residual sum do not depend on its own shrinkage. Storing them instead of the bias reduces shrinkage
to a column expression, so one fit covers a whole parameter grid. Biases of the same term that use different residuals
are extra columns in the same table, so any number of models can be fitted with one training scan per term.

Each scan joins the ratings to at most one table. A term's parent bias is constant within each key, so it is subtracted
after aggregation, and the catalogue is joined to the item totals rather than to the ratings. When the data is large
enough that these joins would shuffle the ratings, they are partitioned into ``RatingBlocks`` instead, and only the
biases are shuffled.

Expressions are built as SQL strings because a parameter sweep has hundreds, and each ``Column`` operator is a JVM call.
"""

from __future__ import annotations

import copy
import hashlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, nullifzero

from halfstar.errors import NoRatingsError
from halfstar.functions.ratings import genre_key, to_utc_year
from halfstar.models.bias_model import BiasModel, FitMethod
from halfstar.models.blocks import ITEMS, NO_CELL, USERS, CellBlock, RatingBlocks
from halfstar.models.gathering import gather, should_use_packets
from halfstar.models.terms import (
    FINAL_CHAIN,
    ITEM,
    ITEM_YEAR,
    TERMS,
    USER,
    USER_GENRE,
    Bias,
    Chain,
    Term,
)
from halfstar.operators.lookup import (
    HotKeys,
    flag_matches,
    semi_join,
    lookup,
    materialize_for_stats,
)
from halfstar.operators.summaries import MIN_GENRE_COUNT, get_supported_genres
from halfstar.sources.scratch import ScratchFolder, get_current_scope, materialize

# A block holds all of a term's sums in memory. Above this limit, fall back to Spark's aggregation, which can spill.
MAX_BLOCK_SUMS = 16

# Takes a name and a function that builds a table, persists the table, and returns it as read back from storage.
Store = Callable[[str, Callable[[], DataFrame]], DataFrame]

# Maps each residual sum column in a term's table to the biases subtracted to compute it.
ResidualSpecs = Mapping[str, Chain]


def store_in_scratch(name: str, build: Callable[[], DataFrame]) -> DataFrame:
    return materialize(build())


def count_column(term: Term) -> str:
    """Return the name of a term's training row count column, which is null for unseen keys after ``BiasFit.attach``."""
    return f"n_{term.name}"


def bias_sql(*biases: Bias) -> str:
    """Build a SQL expression that sums the biases from their tables' columns. Unseen keys contribute 0."""
    bias_exprs = [
        f"coalesce({_sum_column_name(b)} / ({count_column(b.term)} + {float(b.lam)!r}D), 0D)"
        for b in biases
    ]
    return f"({' + '.join(bias_exprs) or '0D'})"


class BiasFit:
    """Lazily fits and caches biases for a table of valid ratings.

    The user-genre term requires ``catalogue`` and only covers genre strings with at least ``min_genre_count`` ratings.
    To resume after a restart, pass a ``store`` that checkpoints tables by name.

    ``items`` has one row per rated or catalogued item: ``item_id, n, total`` (rating count and sum, both null for
    unrated items) and, given a catalogue, the genre key ``genres``. ``is_large`` is true when the tables are too large
    to broadcast.
    """

    def __init__(
        self,
        train: DataFrame,
        catalogue: DataFrame | None = None,
        min_genre_count: int = MIN_GENRE_COUNT,
        store: Store = store_in_scratch,
    ):
        self.train = train
        self.min_genre_count = min_genre_count
        self._has_genres = catalogue is not None
        self._store = store
        self._scope = get_current_scope()
        self._prepared: list[DataFrame] = []
        ratings = train.select(
            "user_id", "item_id", "rating", to_utc_year().alias("year_rated")
        )
        # Training rows and their hot keys for each term.
        self._scans = dict.fromkeys(TERMS, HotKeys(ratings))
        self._blocks: dict[HotKeys, RatingBlocks] = {}

        self.items = store("item_totals", lambda: _item_totals(train, catalogue))
        self.n_train, rating_sum = self.items.selectExpr("sum(n)", "sum(total)").first()
        if not self.n_train:
            raise NoRatingsError(
                "cannot fit a model: the training table has no valid rating"
            )
        self.mean = rating_sum / self.n_train
        self.is_large = should_use_packets(train, self.n_train)

        item_sums_df = self.items.selectExpr(
            "*", f"total - n * {self.mean!r}D AS {_sum_column_name(Bias(ITEM))}"
        )
        self._tables: dict[Term, list[DataFrame]] = {term: [] for term in TERMS}
        self._tables[ITEM].append(
            item_sums_df.withColumnRenamed("n", count_column(ITEM)).drop("total")
        )

    def blocks(self, term: Term = USER) -> RatingBlocks:
        """Return a term's training rows partitioned into blocks, valid until this fit's scratch scope ends."""
        scan = self._scans[term]
        if scan not in self._blocks:
            supported_genres_df = (
                get_supported_genres(self.items, self.min_genre_count)
                if self._has_genres
                else None
            )
            scratch_folder = self._scope or ScratchFolder(self.train.sparkSession)
            self._blocks[scan] = RatingBlocks(
                scan.rows, self.n_train, self.items, supported_genres_df, scratch_folder
            )
        return self._blocks[scan]

    def prediction_sql(self, chain: Chain) -> str:
        """Build a chain's prediction SQL for the output of ``attach``. It is not clipped to the rating scale."""
        return f"({self.mean!r}D + {bias_sql(*chain)})"

    def prediction(self, chain: Chain) -> Column:
        return expr(self.prediction_sql(chain))

    def attach(self, df: DataFrame, *chains: Chain) -> DataFrame:
        """Add ``year_rated``, ``genres`` and the columns the chains' predictions need, using one join per term."""
        tables = self._tables_for(
            [Bias(ITEM), *(bias for chain in chains for bias in chain)]
        )
        if not any(df is prepared_df for prepared_df in self._prepared):
            added_columns = [
                name
                for table in tables.values()
                for name in table.columns
                if name not in ("user_id", "item_id")
            ]
            df = df.drop(*added_columns).withColumn("year_rated", to_utc_year())
        hot_keys = HotKeys(df)
        for term, table in tables.items():
            missing_columns = [name for name in table.columns if name not in df.columns]
            if missing_columns:
                df = lookup(
                    df,
                    table.selectExpr(*term.keys, *missing_columns),
                    term.keys,
                    hot_keys,
                )
            if "genres" in missing_columns:
                df = df.withColumn("genres", genre_key())
        return df

    def for_scoring(self, df: DataFrame, *chains: Chain) -> DataFrame:
        """Like ``attach``, for callers that only need ``rating`` from the input. Shuffles far less for large fits."""
        tables = self._tables_for(
            [Bias(ITEM), *(bias for chain in chains for bias in chain)]
        )
        n_sums = max(
            len(table.drop(*term.keys, count_column(term)).columns)
            for term, table in tables.items()
        )
        is_prepared = any(df is prepared_df for prepared_df in self._prepared)
        if (
            is_prepared
            or n_sums > MAX_BLOCK_SUMS
            or not (self.is_large and should_use_packets(df, self.n_train))
        ):
            return self.attach(df, *chains)
        tables[ITEM] = tables[ITEM].drop("genres").dropna()
        joined_df = gather(
            df, tables, self.items if USER_GENRE in tables else None, self.n_train
        )
        return joined_df.withColumns(
            {name: nullifzero(name) for name in map(count_column, tables)}
        )

    def prepare(self, df: DataFrame, *chains: Chain) -> DataFrame:
        """Materialize the output of ``attach`` for repeated scoring. Later calls on it join only missing columns."""
        self._prepared.append(materialize(self.attach(df, *chains)))
        return self._prepared[-1]

    def predict(self, df: DataFrame, chain: Chain = FINAL_CHAIN) -> DataFrame:
        """Run ``attach`` for a single chain and add its prediction as ``pred``."""
        return self.attach(df, chain).withColumn("pred", self.prediction(chain))

    def estimates(self, **biases: Bias) -> DataFrame:
        """Return the key, ``n`` and one column per named bias for each trained key. The biases must share a term."""
        ((term, table),) = self._tables_for(biases.values()).items()
        bias_exprs = [f"{bias_sql(bias)} AS {name}" for name, bias in biases.items()]
        return table.selectExpr(
            *term.keys, f"{count_column(term)} AS n", *bias_exprs
        ).where("n IS NOT NULL")

    def model(self, chain: Chain = FINAL_CHAIN) -> BiasModel:
        """Export a chain as a standalone model that can be saved and used without the training data."""
        self._tables_for(chain)
        return BiasModel(
            mean=self.mean,
            n_train=self.n_train,
            min_genre_count=self.min_genre_count,
            shrinkage={bias.term: bias.lam for bias in chain},
            tables={bias.term: self.estimates(bias=bias) for bias in chain},
            method=_infer_fit_method(chain),
        )

    def narrowed_to(self, holdout: DataFrame) -> BiasFit:
        """Return a copy that fits user-genre biases only for the keys in ``holdout``. Use it only to score that holdout.

        The user-genre table is by far the largest, so the extra join pays off when it is refitted many times.
        """
        hot_keys = self._scans[USER_GENRE]
        holdout_keys_df = materialize(
            self.attach(holdout).select(*USER_GENRE.keys).distinct()
        )
        with_genres_df = lookup(
            hot_keys.rows, self.items.select("item_id", "genres"), ITEM.keys, hot_keys
        )
        filtered_df = semi_join(
            with_genres_df, holdout_keys_df, USER_GENRE.keys, hot_keys
        ).drop("genres")

        narrowed_fit = copy.copy(self)
        narrowed_fit._store, narrowed_fit._prepared = store_in_scratch, []
        narrowed_fit._scans = self._scans | {
            USER_GENRE: HotKeys(materialize(filtered_df))
        }
        narrowed_fit._tables = {
            term: list(tables) for term, tables in self._tables.items()
        }
        return narrowed_fit

    def _tables_for(self, biases: Iterable[Bias]) -> dict[Term, DataFrame]:
        """Fit the biases and their dependencies, then return each term's table pruned to the columns the biases need."""
        requested = set(biases)
        required = set(_with_dependencies(requested))
        fitted_tables: dict[Term, DataFrame] = {}
        pruned_tables: dict[Term, DataFrame] = {}
        for term in TERMS:
            specs = {
                _sum_column_name(bias): bias.against
                for bias in sorted(required, key=str)
                if bias.term == term
            }
            if specs:
                fitted_tables[term] = self._table_with(term, specs, fitted_tables)
            sum_columns = sorted(
                {_sum_column_name(bias) for bias in requested if bias.term == term}
            )
            if sum_columns:
                genre_columns = ["genres"] if term == ITEM and self._has_genres else []
                pruned_tables[term] = fitted_tables[term].selectExpr(
                    *term.keys, *genre_columns, count_column(term), *sum_columns
                )
        return pruned_tables

    def _table_with(
        self, term: Term, specs: ResidualSpecs, fitted_tables: Mapping[Term, DataFrame]
    ) -> DataFrame:
        for table in self._tables[term]:
            if specs.keys() <= set(table.columns):
                return table
        name = f"{term.name}_sums_{_digest(sorted(specs))}"
        self._tables[term].append(
            self._store(name, lambda: self._fit_term(term, specs, fitted_tables))
        )
        return self._tables[term][-1]

    def _fit_term(
        self, term: Term, specs: ResidualSpecs, fitted_tables: Mapping[Term, DataFrame]
    ) -> DataFrame:
        use_blocks = self.is_large and len(specs) <= MAX_BLOCK_SUMS
        sum_residuals = self._sum_in_blocks if use_blocks else self._sum_residuals
        if term == USER and use_blocks and not self._has_genres:
            # Without genres this is usually the last term, and a block layout is not worth building for one step.
            predictions_df = fitted_tables[ITEM].selectExpr(
                "item_id", *self._expected(term, specs)
            )
            return _residual_sums(
                gather(self.train, {ITEM: predictions_df}, None, self.n_train),
                term,
                specs,
            )
        if term == USER:
            return sum_residuals(term, specs, fitted_tables[ITEM], ITEM.keys)

        if term == ITEM_YEAR:
            sums_df = sum_residuals(term, specs, fitted_tables[USER], USER.keys)
            # Keep the item columns in this table so that the user-genre scan needs only one join.
            sums_df = self._subtract_parent(term, specs, sums_df, fitted_tables[ITEM])
            if not self._has_genres:
                return sums_df
            supported_genres_df = materialize_for_stats(
                get_supported_genres(self.items, self.min_genre_count)
            )
            return flag_matches(
                sums_df,
                supported_genres_df,
                ["genres"],
                "supported",
                HotKeys(self.items),
            )

        if not self._has_genres:
            raise ValueError("the user-genre bias needs a catalogue")
        if use_blocks:
            return self._sum_in_blocks(
                term,
                specs,
                fitted_tables[ITEM_YEAR],
                ITEM_YEAR.keys,
                fitted_tables[USER],
            )
        sums_df = self._sum_residuals(
            term, specs, fitted_tables[ITEM_YEAR].where("supported"), ITEM_YEAR.keys
        )
        return self._subtract_parent(
            term, specs, sums_df, fitted_tables[USER]
        ).selectExpr(*sums_df.columns)

    def _sum_residuals(
        self,
        term: Term,
        specs: ResidualSpecs,
        lookup_df: DataFrame,
        join_keys: Sequence[str],
    ) -> DataFrame:
        """Compute the row count and each spec's residual sum per key, subtracting all biases except the term's parent.

        ``lookup_df`` is the single table holding those biases. Ratings that get no key from it, because their genre
        string is unsupported, are dropped.
        """
        hot_keys = self._scans[term]
        missing_keys = [key for key in term.keys if key not in hot_keys.rows.columns]
        joined_df = lookup(
            hot_keys.rows,
            lookup_df.selectExpr(
                *join_keys, *missing_keys, *self._expected(term, specs)
            ),
            join_keys,
            hot_keys,
        )
        return _residual_sums(joined_df, term, specs)

    def _sum_in_blocks(
        self,
        term: Term,
        specs: ResidualSpecs,
        lookup_df: DataFrame,
        join_keys: Sequence[str],
        parent_df: DataFrame | None = None,
    ) -> DataFrame:
        """Like ``_sum_residuals``, without shuffling ratings. Also subtracts parent biases if ``parent_df`` is given."""
        blocks = self.blocks(term)
        by_cell = len(join_keys) > 1
        has_parent = parent_df is not None
        source, target = (USERS, ITEMS) if term == ITEM_YEAR else (ITEMS, USERS)
        by_user = term != USER_GENRE
        # A strip must not hold more sums than a block, so batch the columns when a strip spans many tiles.
        prediction_exprs = self._expected(term, specs)
        batch_size = max(1, MAX_BLOCK_SUMS // blocks.n_tiles)
        batches = []
        for start in range(0, len(prediction_exprs), batch_size):
            prediction_packets = blocks.deal(
                lookup_df.selectExpr(
                    *join_keys, *prediction_exprs[start : start + batch_size]
                ),
                join_keys,
            )
            batches.append(
                blocks.send(
                    source,
                    prediction_packets,
                    lambda block: block.dealt(by_cell),
                    len(batches),
                    by_user,
                )
            )
        packets = reduce(lambda acc, df: acc.union(df), batches)
        if has_parent:
            parent_exprs = [
                f"{_parent_sql(term, subtracted_biases)} AS {column}"
                for column, subtracted_biases in specs.items()
            ]
            packets = packets.union(
                blocks.deal(
                    parent_df.selectExpr(*term.parent.keys, *parent_exprs),
                    term.parent.keys,
                )
            )
        long_columns = [
            *("genre_id" if key == "genres" else key for key in term.keys),
            count_column(term),
        ]
        dtypes = dict.fromkeys(long_columns, "long") | dict.fromkeys(specs, "double")

        def sum_block_residuals(block: CellBlock) -> pa.Table:
            sums = block.total - block.received(by_owner=term == USER)
            if has_parent:
                sums -= block.n * block.dealt()
            if term.parent:
                cells = pa.table(
                    [block.owner, block.cell, block.n, *sums], list(dtypes)
                )
                return cells.filter(block.cell != NO_CELL)
            owner_ids, offsets = np.unique(block.owner, return_index=True)
            return pa.table(
                [
                    owner_ids,
                    *(np.add.reduceat(values, offsets) for values in (block.n, *sums)),
                ],
                list(dtypes),
            )

        sums_df = blocks.visit(
            target,
            packets,
            sum_block_residuals,
            ", ".join(map(" ".join, dtypes.items())),
        )
        if term == USER_GENRE:
            sums_df = blocks.with_genres(sums_df)
        key_exprs = [
            f"int({key}) AS {key}" if key == "year_rated" else key for key in term.keys
        ]
        return sums_df.selectExpr(*key_exprs, count_column(term), *specs)

    def _expected(self, term: Term, specs: ResidualSpecs) -> list[str]:
        return [
            f"{self.prediction_sql(tuple(bias for bias in subtracted_biases if bias.term != term.parent))} AS {column}"
            for column, subtracted_biases in specs.items()
        ]

    def _subtract_parent(
        self, term: Term, specs: ResidualSpecs, sums_df: DataFrame, parent_df: DataFrame
    ) -> DataFrame:
        adjusted_sums = {}
        for column, subtracted_biases in specs.items():
            adjusted_sums[column] = expr(
                f"{column} - {count_column(term)} * {_parent_sql(term, subtracted_biases)}"
            )
        return lookup(
            sums_df, parent_df, term.parent.keys, self._scans[term]
        ).withColumns(adjusted_sums)


def _residual_sums(df: DataFrame, term: Term, specs: ResidualSpecs) -> DataFrame:
    sum_exprs = [expr(f"sum(rating - {column}) AS {column}") for column in specs]
    return (
        df.dropna(subset=term.keys)
        .groupBy(*term.keys)
        .agg(count("*").alias(count_column(term)), *sum_exprs)
    )


def _parent_sql(term: Term, subtracted_biases: Chain) -> str:
    return bias_sql(*(bias for bias in subtracted_biases if bias.term == term.parent))


def _infer_fit_method(chain: Chain) -> FitMethod:
    subtracted_biases = next(
        (bias.against for bias in chain if bias.term == USER), None
    )
    return {
        chain[:1]: FitMethod.SHRUNK_THROUGHOUT,
        (Bias(ITEM),): FitMethod.ONE_PASS,
    }.get(subtracted_biases, FitMethod.CUSTOM)


def _item_totals(train: DataFrame, catalogue: DataFrame | None) -> DataFrame:
    totals_df = train.groupBy("item_id").agg(
        count("*").alias("n"), F.sum("rating").alias("total")
    )
    if catalogue is None:
        return totals_df
    return totals_df.join(
        catalogue.select("item_id", "genres"), "item_id", "full"
    ).withColumn("genres", genre_key())


def _with_dependencies(biases: Iterable[Bias]) -> Iterator[Bias]:
    """Yield the biases and their dependencies, adding skipped terms because a scan reads every earlier term's table."""
    for bias in biases:
        yield bias
        subtracted_terms = {dependency.term for dependency in bias.against}
        skipped_biases = [
            Bias(term)
            for term in TERMS[: TERMS.index(bias.term)]
            if term not in subtracted_terms
        ]
        yield from _with_dependencies([*bias.against, *skipped_biases])


def _sum_column_name(bias: Bias) -> str:
    """Derive the column name from the subtracted biases, so it is stable across processes and shrinkage values."""
    return f"{bias.term.name}_sum_{_digest(bias.against)}"


def _digest(parts: Iterable[object]) -> str:
    return hashlib.sha256(" ".join(map(str, parts)).encode()).hexdigest()[:12]
