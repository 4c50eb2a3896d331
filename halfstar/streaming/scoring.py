"""Streaming inference for prediction requests."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.storage import load_model
from halfstar.sources.folders import Folder, Location
from halfstar.sources.tables import StoredTable
from halfstar.streaming.batches import run_micro_batches


class RequestScorer:
    """Appends one ``request_id, pred, cold_user, cold_item`` row per request to the ``predictions`` table."""

    def __init__(self, spark: SparkSession, output: Location):
        self.folder = Folder(spark, output)
        self.predictions = StoredTable(spark, self.folder / "predictions")

    def run(
        self,
        model_path: Location,
        requests: DataFrame,
        catalogue: DataFrame,
        interval: str | None = None,
    ) -> None:
        """Score incoming requests. The model is loaded once; restart the stream to pick up a newer version."""
        model = load_model(self.folder.spark, model_path)

        def score_batch(batch_df: DataFrame) -> DataFrame:
            return model.predict(batch_df, catalogue).select(
                "request_id", "pred", "cold_user", "cold_item"
            )

        run_micro_batches(
            requests,
            [(self.predictions, score_batch)],
            self.folder / "checkpoint",
            interval,
        )
