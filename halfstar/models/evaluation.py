"""Compare models on a holdout set, which is joined and scanned once regardless of the number of models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, lit, var_pop

from halfstar.functions.aggregates import rmse
from halfstar.models.fitting import BiasFit, bias_sql
from halfstar.models.terms import (
    UNREGULARIZED_CHAIN,
    TERMS,
    Chain,
    Shrinkage,
    bias_chain,
    chain_prefixes,
    partly_shrunk_chain,
)

# Scores within this tolerance are tied: the difference is floating-point noise from partition summation order.
TIE_TOLERANCE = 1e-12

# Number of standard errors a gain must exceed to be statistically significant.
SIGNIFICANCE_Z = 1.96

TERM_NAMES = [term.name for term in TERMS]


def overall_error(predictions_df: DataFrame) -> DataFrame:
    """Return a single row with the row count ``n`` and the ``rmse`` of the ``pred`` column."""
    return predictions_df.agg(count("*").alias("n"), rmse(col("pred")).alias("rmse"))


def mean_baseline(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Score the training mean ``mu`` as a baseline. Returns one ``n_train, mu, n_test, rmse`` row, even for empty input."""
    train_stats = train.selectExpr(
        "struct(count(*) AS n_train, avg(rating) AS mu)"
    ).scalar()
    holdout_stats_df = holdout.agg(
        count("*").alias("n_test"),
        avg("rating").alias("mean"),
        var_pop("rating").alias("var"),
    )
    return holdout_stats_df.withColumn("fit", train_stats).selectExpr(
        "fit.*", "n_test", "sqrt(var + pow(fit.mu - mean, 2)) AS rmse"
    )


def score_predictions(
    rows: DataFrame,
    prediction_exprs: Sequence[str],
    contest: str | None = None,
    **labels: Sequence[float | str],
) -> DataFrame:
    """Return one row of labels and ``n, rmse, gain, best`` per SQL prediction expression, even for empty input.

    The expressions must never evaluate to null. Each keyword defines a label column with one value per prediction.
    ``gain`` is the relative improvement over the first prediction, and ``best`` flags the lowest RMSE, with ties going
    to the earliest. If ``contest`` names a label, both are computed within each contiguous group of its values.
    """
    groups = list(labels[contest]) if contest else [None] * len(prediction_exprs)
    struct_exprs = []
    for index, group in enumerate(groups):
        group_start = groups.index(group)
        fields = {name: values[index] for name, values in labels.items()}
        fields |= {
            "first": group_start + 1,
            "size": groups.count(group),
            "place": index - group_start,
        }
        struct_exprs.append(
            f"struct({', '.join(f'{_sql_literal(value)} AS {name}' for name, value in fields.items())})"
        )

    rmse_sql = ", ".join(
        f"sqrt(try_divide(sum(pow({expr} - rating, 2)), count(*)))"
        for expr in prediction_exprs
    )
    return (
        rows.selectExpr("count(*) AS n", f"array({rmse_sql}) AS errors")
        .selectExpr("*", f"inline(array({', '.join(struct_exprs)}))")
        .selectExpr("*", "slice(errors, first, size) AS rivals")
        .selectExpr(
            "*",
            f"transform(rivals, error -> error <= array_min(rivals) + {TIE_TOLERANCE}) AS lowest",
        )
        .selectExpr(
            *labels,
            "n",
            "rivals[place] AS rmse",
            f"if(rivals[0] > {TIE_TOLERANCE}, 1 - rivals[place] / rivals[0], NULL) AS gain",
            "array_position(lowest, true) = place + 1 AS best",
        )
    )


def _sql_literal(value: float | str) -> str:
    return f"{value!r}D" if isinstance(value, float) else repr(value)


def score_chains(
    fit: BiasFit,
    holdout: DataFrame,
    chains: Sequence[Chain],
    contest: str | None = None,
    **labels: Sequence,
) -> DataFrame:
    """Score bias chains with ``score_predictions``, fitting them as needed. Shared biases are evaluated once."""
    unique_biases = dict.fromkeys(bias for chain in chains for bias in chain)
    bias_aliases = {bias: f"bias_{index}" for index, bias in enumerate(unique_biases)}
    bias_exprs = [
        f"{bias_sql(bias)} AS {alias}" for bias, alias in bias_aliases.items()
    ]
    scoring_df = fit.for_scoring(holdout, *chains).selectExpr("rating", *bias_exprs)
    prediction_exprs = [
        " + ".join([f"{fit.mean!r}D", *(bias_aliases[bias] for bias in chain)])
        for chain in chains
    ]
    return score_predictions(scoring_df, prediction_exprs, contest, **labels)


def nested_predictions(
    fit: BiasFit, rows: DataFrame, chain: Chain = UNREGULARIZED_CHAIN
) -> DataFrame:
    """Add ``pred_mean`` and a ``pred_<term>`` column for the chain prefix ending at each term."""
    names = ["mean", *(bias.term.name for bias in chain)]
    pred_columns = [
        fit.prediction(prefix).alias(f"pred_{name}")
        for name, prefix in zip(names, chain_prefixes(chain), strict=True)
    ]
    return fit.attach(rows, chain).select(*rows.columns, *pred_columns)


def evaluate_unregularized_steps(fit: BiasFit, holdout: DataFrame) -> DataFrame:
    """Compute RMSE for the mean baseline and after adding each unregularized bias, with the ``gain`` over the mean."""
    return score_chains(
        fit,
        holdout,
        chain_prefixes(UNREGULARIZED_CHAIN),
        step=range(1, 6),
        model=["mean", *TERM_NAMES],
    ).drop("best")


def evaluate_shrinkage_steps(
    fit: BiasFit, holdout: DataFrame, shrinkage: Shrinkage = Shrinkage()
) -> DataFrame:
    """Compute the full model's RMSE as shrinkage is applied to one more bias at each step."""
    steps = range(1, len(TERMS) + 1)
    chains = [partly_shrunk_chain(step, shrinkage) for step in steps]
    return score_chains(fit, holdout, chains, step=steps, model=TERM_NAMES).drop(
        "gain", "best"
    )


def compare_chains(
    fit: BiasFit, holdout: DataFrame, shrinkage: Shrinkage = Shrinkage()
) -> DataFrame:
    """Compare the default chain with one that applies shrinkage throughout, for prefixes of one to four terms."""
    variants = {
        "default": bias_chain(shrinkage),
        "all_shrunk": bias_chain(shrinkage, shrunk_throughout=True),
    }
    names, chains = zip(
        *[
            (name, prefix)
            for name, chain in variants.items()
            for prefix in chain_prefixes(chain)[1:]
        ]
    )
    return score_chains(
        fit, holdout, chains, chain=names, n_terms=list(map(len, chains))
    ).drop("n", "gain", "best")


def paired_gains(
    fit: BiasFit, holdout: DataFrame, chains: Sequence[Chain]
) -> DataFrame:
    """Run a paired significance test on per-row squared errors between each chain and the previous one."""
    squared_error_exprs = [
        f"pow({fit.prediction_sql(chain)} - rating, 2) AS error_{step}"
        for step, chain in enumerate(chains)
    ]
    gain_exprs = {
        step: f"error_{step - 1} - error_{step}" for step in range(1, len(chains))
    }
    stats_exprs = [
        f"struct({step} AS step, count(*) AS n, avg({gain}) AS mean_gain,"
        f" try_divide(stddev_samp({gain}), sqrt(count(*))) AS std_error)"
        for step, gain in gain_exprs.items()
    ]
    errors_df = fit.attach(holdout, *chains).selectExpr(*squared_error_exprs)
    stats_df = errors_df.selectExpr(
        f"array({', '.join(stats_exprs)}) AS tests"
    ).selectExpr("inline(tests)")
    is_significant = (
        col("mean_gain") > col("std_error") * SIGNIFICANCE_Z + TIE_TOLERANCE
    )
    return stats_df.withColumn("significant", coalesce(is_significant, lit(False)))
