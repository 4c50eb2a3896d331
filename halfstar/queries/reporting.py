"""Report generation from a saved training run."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.plans.report import save_run, write_report
from halfstar.queries import sql
from halfstar.sources.dataset import Dataset
from halfstar.sources.scratch import allocate_scratch_folder


def report_from_saved_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a training run, then generate the report's metrics and tables using only the saved artifacts."""
    data = Dataset(spark, data_dir)
    run_path = output or allocate_scratch_folder(spark, "run")
    save_run(data.train, data.test, data.catalogue, run_path)
    return write_report(spark, run_path)


REPORT_FROM_SAVED_RUN_SQL = f"""{sql.WITH_MODEL},
    described AS (FROM train UNION ALL FROM test),
    users AS (SELECT avg(rating) AS mean FROM described GROUP BY user_id),
    items AS (SELECT avg(rating) AS mean, count(*) AS n FROM described GROUP BY item_id)""" + sql.union_all(
    [
        f"SELECT '{metric_name}' AS figure, ({metric_expr})::DOUBLE AS amount FROM {source}"
        for metric_name, metric_expr, source in [
            ("ratings", "count(*)", "described"),
            ("users", "count(*)", "users"),
            ("items", "count(*)", "items"),
            ("genre_strings", "count(DISTINCT genres)", "described"),
            ("users_mean_ge_3", "avg((mean >= 3)::INT)", "users"),
            ("users_mean_le_2", "avg((mean <= 2)::INT)", "users"),
            ("items_mean_3_to_4", "avg((mean BETWEEN 3 AND 4)::INT)", "items"),
            ("items_count_le_10", "avg((n <= 10)::INT)", "items"),
            ("items_count_ge_100", "avg((n >= 100)::INT)", "items"),
            *[
                (f"rmse_{n}", sql.rmse(prediction), sql.build_scoring_subquery("test"))
                for n, prediction in enumerate(sql.PLAIN_PREDICTIONS)
            ],
        ]
    ]
)
