"""Rating analytics and prediction on Apache Spark.

DATA is a directory of Parquet tables such as ratings.parquet and movies.parquet. Every job prints the first rows of its
result; the full result is written to its output directory.
"""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from halfstar import queries
from halfstar.errors import HalfstarError
from halfstar.models.custom_terms import TermDefinition, parse_terms
from halfstar.models.intervals import CONFIDENCE, GROUPS
from halfstar.models.segments import N_SEGMENTS
from halfstar.models.storage import load_intervals, load_model
from halfstar.models.terms import Shrinkage
from halfstar.operators.dense_core import MIN_PARTNERS
from halfstar.operators.splits import SplitSettings
from halfstar.operators.summaries import MIN_GENRE_COUNT
from halfstar.plans.ingest import ingest_files
from halfstar.plans.preparation import (
    write_dense_core,
    write_history_features,
    write_taste_segments,
)
from halfstar.plans.promotion import retrain_and_promote
from halfstar.plans.report import write_report, write_results
from halfstar.plans.scoring import (
    recommend_and_save,
    score_requests,
    score_with_intervals,
)
from halfstar.plans.splits import split_raw_files
from halfstar.plans.study import StudySettings, run_study
from halfstar.plans.training import (
    cross_validate_and_save,
    factorise_and_save,
    fit_and_save,
    fit_intervals_and_save,
    fit_terms_and_save,
    solve_and_save,
    tune_and_validate,
)
from halfstar.plans.upkeep import LatestRatings, fold_in_users
from halfstar.session import build_session, create_local_dataframe
from halfstar.sources.dataset import Dataset
from halfstar.sources.tables import StoredTable
from halfstar.streaming.batches import read_feed, read_requests
from halfstar.streaming.ingest import DeliveryLoader, FeedLoader
from halfstar.streaming.monitors import (
    DailyErrorMonitor,
    GenrePopularityMonitor,
    ItemBiasMonitor,
    UserBiasMonitor,
)
from halfstar.streaming.scoring import RequestScorer


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in ``halfstar.queries`` submodules that take ``data_dir``, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            if "data_dir" in inspect.signature(
                function
            ).parameters and not name.startswith("_"):
                queries_by_name[name] = function
    return dict(sorted(queries_by_name.items()))


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a built-in query."""
    result = discover_queries()[args.name](spark, args.data)
    return StoredTable(spark, args.save).replace(result) if args.save else result


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load raw text files into a typed rating table."""
    return ingest_files(spark, args.rating_files, args.catalogue_files, args.output)


def _split(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Split raw text files into train, test and validation tables."""
    return (
        split_raw_files(spark, args.rating_files, args.catalogue_files, args.output)
        .groupBy("split")
        .count()
    )


def _study(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run or resume the end-to-end study from raw text files."""
    settings = StudySettings(
        SplitSettings(),
        None if args.tune else Shrinkage(*args.shrinkage),
        args.min_genre_count,
    )
    return run_study(
        spark, args.rating_files, args.catalogue_files, args.output, settings
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the report tables for a saved study."""
    return write_report(spark, args.study)


def _results(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write only the model scores, shrinkage curves and validation score of a saved study."""
    return write_results(spark, args.study)


def _fit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit and save a model with the given shrinkage parameters."""
    dataset = Dataset(spark, args.data)
    shrinkage = Shrinkage(*args.shrinkage)
    model = fit_and_save(
        dataset.table("ratings"),
        dataset.catalogue,
        args.model,
        shrinkage,
        args.min_genre_count,
    )
    return model.to_frame().groupBy("term").count()


def _fit_terms(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit and save a model with terms defined in a JSON file."""
    dataset = Dataset(spark, args.data)
    return (
        fit_terms_and_save(dataset.train, dataset.catalogue, args.terms, args.model)
        .to_frame()
        .groupBy("term")
        .count()
    )


def _cross_validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Tune the shrinkage parameters by cross-validation, then refit and save the model."""
    dataset = Dataset(spark, args.data)
    return cross_validate_and_save(
        dataset.table("ratings"), dataset.catalogue, args.output, args.folds
    )


def _tune(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Tune the shrinkage parameters, then save and validate the tuned model."""
    return tune_and_validate(Dataset(spark, args.data), args.output)


def _solve(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit all biases jointly to convergence, and save the model and its iteration history."""
    dataset = Dataset(spark, args.data)
    return (
        solve_and_save(dataset.train, dataset.catalogue, args.output)
        .to_frame()
        .groupBy("term")
        .count()
    )


def _factorise(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit and save user and item latent factors."""
    return factorise_and_save(Dataset(spark, args.data).train, args.output).items


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score every row of score_requests with a saved model."""
    dataset = Dataset(spark, args.data)
    return score_requests(
        args.model, dataset.table("score_requests"), dataset.catalogue, args.output
    )


def _fit_intervals(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit and save a model and its prediction interval margins."""
    fit_intervals_and_save(Dataset(spark, args.data), args.model, args.confidence)
    intervals = load_intervals(spark, args.model)
    rows = [
        (*bands, *metrics)
        for bands, *metrics in zip(GROUPS, intervals.margins, intervals.coverages)
    ]
    return create_local_dataframe(
        spark,
        rows,
        "user_band string, item_band string, margin double, coverage double",
    )


def _score_intervals(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score every row of score_requests with a saved model, including prediction intervals."""
    dataset = Dataset(spark, args.data)
    return score_with_intervals(
        args.model, dataset.table("score_requests"), dataset.catalogue, args.output
    )


def _promote(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Retrain on new raw deliveries, and promote the new model to OUTPUT/in_service if it performs better."""
    return retrain_and_promote(
        spark, args.rating_files, args.catalogue_files, args.deliveries, args.output
    )


def _core(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Filter ratings to the k-core, in which every remaining user and item has enough ratings."""
    return write_dense_core(
        Dataset(spark, args.data).train, args.output, args.min_partners
    )


def _features(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write every rating with point-in-time features: the counts and means of earlier ratings."""
    dataset = Dataset(spark, args.data)
    return write_history_features(dataset.train, dataset.catalogue, args.output)


def _segment(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Segment users by their preferences for individual genres."""
    dataset = Dataset(spark, args.data)
    return write_taste_segments(
        dataset.train, dataset.catalogue, args.output, args.segments
    )


def _recommend(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write each user's top-N unrated items, as ranked by a saved model."""
    dataset = Dataset(spark, args.data)
    return recommend_and_save(
        args.model, dataset.train, dataset.catalogue, args.output, args.top
    )


def _fold_in(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add new users from rating_feed to a saved model."""
    return fold_in_users(args.model, Dataset(spark, args.data).table("rating_feed"))


def _merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Upsert rating_feed into a table of latest ratings, which is initialized from ratings on the first run."""
    dataset = Dataset(spark, args.data)
    latest_ratings = LatestRatings(spark, args.output)
    if not latest_ratings.table.exists():
        latest_ratings.start_from(dataset.table("ratings"))
    latest_ratings.merge(dataset.table("rating_feed"))
    return latest_ratings.read()


def _stream_deliveries(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest raw rating files as they arrive in delivery=NAME partition directories."""
    loader = DeliveryLoader(spark, args.output)
    loader.run(args.arrivals, interval=args.interval)
    return loader.summary()


def _stream_feed(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Deduplicate streaming ratings and append them to a rating table."""
    loader = FeedLoader(spark, args.output)
    loader.run(
        read_feed(spark, args.arrivals),
        Dataset(spark, args.data).catalogue,
        args.interval,
    )
    return loader.ratings.read()


def _stream_requests(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score prediction requests as they arrive."""
    scorer = RequestScorer(spark, args.output)
    scorer.run(
        args.model,
        read_requests(spark, args.arrivals),
        Dataset(spark, args.data).catalogue,
        args.interval,
    )
    return scorer.predictions.read()


def _stream_item_bias(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally update each item's rating count, mean and bias."""
    monitor = ItemBiasMonitor(spark, args.output)
    monitor.run(
        Dataset(spark, args.data).table("ratings"),
        read_feed(spark, args.arrivals),
        args.interval,
    )
    return monitor.read()


def _stream_user_bias(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally update each user's bias using a saved model's item biases."""
    monitor = UserBiasMonitor(spark, args.output)
    monitor.run(args.model, read_feed(spark, args.arrivals), args.interval)
    return monitor.read()


def _stream_daily_error(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Monitor a saved model's daily error on streaming ratings."""
    monitor = DailyErrorMonitor(spark, args.output)
    model = load_model(spark, args.model)
    monitor.run(
        model,
        read_feed(spark, args.arrivals),
        Dataset(spark, args.data).catalogue,
        args.interval,
    )
    return monitor.read()


def _stream_genres(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Monitor the rating count and mean per genre string over a one-week sliding window."""
    monitor = GenrePopularityMonitor(spark, args.output)
    monitor.run(
        read_feed(spark, args.arrivals),
        Dataset(spark, args.data).catalogue,
        args.interval,
    )
    return monitor.read()


def _not_negative(text: str) -> float:
    if not float(text) >= 0:
        raise argparse.ArgumentTypeError(f"must be 0 or more, not {text}")
    return float(text)


def _positive(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError(f"must be 1 or more, not {text}")
    return int(text)


def _probability(text: str) -> float:
    if not 0 < float(text) < 1:
        raise argparse.ArgumentTypeError(f"must lie between 0 and 1, not {text}")
    return float(text)


def _terms_file(path: str) -> list[TermDefinition]:
    try:
        return parse_terms(json.loads(Path(path).read_text()))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="halfstar", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if not run through spark-submit"
    )
    parser.add_argument(
        "--scratch",
        help="a folder for intermediate tables, if spark.checkpoint.dir is not set",
    )
    parser.add_argument(
        "--rows", type=int, default=60, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, job: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for path_arg in path_args:
            subparser.add_argument(path_arg, metavar=path_arg.upper())
        return subparser

    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    query_parser.add_argument("data", metavar="DATA")
    query_parser.add_argument(
        "--save", metavar="FOLDER", help="write the whole result here"
    )

    raw_path_args = "rating_files", "catalogue_files", "output"
    add_command("ingest", _ingest, *raw_path_args)
    add_command("split", _split, *raw_path_args)
    study_parser = add_command("study", _study, *raw_path_args)
    study_parser.add_argument(
        "--tune",
        action="store_true",
        help="choose the shrinkages on the test split instead",
    )
    add_command("report", _report, "study")
    add_command("results", _results, "study")
    for fit_parser in (study_parser, add_command("fit", _fit, "data", "model")):
        fit_parser.add_argument(
            "--shrinkage",
            nargs=4,
            type=_not_negative,
            default=Shrinkage(),
            metavar=Shrinkage._fields,
        )
        fit_parser.add_argument("--min-genre-count", type=int, default=MIN_GENRE_COUNT)
    add_command("fit-terms", _fit_terms, "data", "model").add_argument(
        "terms", type=_terms_file, metavar="TERMS"
    )
    add_command("tune", _tune, "data", "output")
    add_command("cross-validate", _cross_validate, "data", "output").add_argument(
        "--folds", type=_positive, default=5
    )
    add_command("solve", _solve, "data", "output")
    add_command("factorise", _factorise, "data", "output")
    add_command("score", _score, "data", "model", "output")
    add_command("recommend", _recommend, "data", "model", "output").add_argument(
        "--top", type=_positive, default=10
    )
    intervals_parser = add_command("fit-intervals", _fit_intervals, "data", "model")
    intervals_parser.add_argument("--confidence", type=_probability, default=CONFIDENCE)
    add_command("score-intervals", _score_intervals, "data", "model", "output")
    add_command(
        "promote", _promote, "rating_files", "catalogue_files", "deliveries", "output"
    )
    add_command("core", _core, "data", "output").add_argument(
        "--min-partners", type=_positive, default=MIN_PARTNERS
    )
    add_command("features", _features, "data", "output")
    add_command("segment", _segment, "data", "output").add_argument(
        "--segments", type=_positive, default=N_SEGMENTS
    )
    add_command("fold-in", _fold_in, "data", "model")
    add_command("merge", _merge, "data", "output")
    for stream_parser in (
        add_command("stream-deliveries", _stream_deliveries, "arrivals", "output"),
        add_command("stream-feed", _stream_feed, "arrivals", "data", "output"),
        add_command(
            "stream-requests", _stream_requests, "arrivals", "data", "model", "output"
        ),
        add_command(
            "stream-item-bias", _stream_item_bias, "arrivals", "data", "output"
        ),
        add_command(
            "stream-user-bias", _stream_user_bias, "arrivals", "model", "output"
        ),
        add_command(
            "stream-daily-error",
            _stream_daily_error,
            "arrivals",
            "data",
            "model",
            "output",
        ),
        add_command("stream-genres", _stream_genres, "arrivals", "data", "output"),
    ):
        stream_parser.add_argument(
            "--interval",
            help="keep running, and look for new files this often, such as '1 minute'",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("halfstar").setLevel(logging.INFO)
    spark_conf = {"spark.checkpoint.dir": args.scratch} if args.scratch else {}
    try:
        args.job(build_session(args.master, spark_conf), args).show(
            args.rows, truncate=60
        )
    except (HalfstarError, AnalysisException) as error:
        print(f"halfstar: {error}", file=sys.stderr)
        return 1
    return 0
