"""Shared streaming utilities: file sources, triggers, and idempotent micro-batch writes.

State is persisted in tables rather than in Spark's state store. Ratings can arrive years late or have future
timestamps, so no watermark could evict state without dropping rows; tables have no such limitation. This also lets
micro-batches use the same skew-resistant joins as the batch jobs.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from halfstar.errors import DataCheckError
from halfstar.session import create_local_dataframe
from halfstar.sources.dataset import FEED_SCHEMA, REQUEST_SCHEMA
from halfstar.sources.folders import Folder, Location
from halfstar.sources.scratch import scratch_scope
from halfstar.sources.tables import KeyedTable, StoredTable

FILES_PER_BATCH = 1000


def create_file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int
) -> DataStreamReader:
    """Create a file stream reader. Overrides ``maxFileAge``, as Spark ignores files over a week old by default."""
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def read_feed(
    spark: SparkSession, path: Location, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream live ratings, including ``arrived_ts``, from a directory of Parquet files."""
    return create_file_stream_reader(spark, FEED_SCHEMA, files_per_batch).parquet(
        str(path)
    )


def read_requests(
    spark: SparkSession, path: Location, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream prediction requests from a directory of Parquet files."""
    return create_file_stream_reader(spark, REQUEST_SCHEMA, files_per_batch).parquet(
        str(path)
    )


def run_micro_batches(
    stream: DataFrame,
    outputs: Sequence[tuple[StoredTable, Callable[[DataFrame], DataFrame]]],
    checkpoint: Location,
    interval: str | None = None,
) -> None:
    """Transform each micro-batch and write it to every output, upserting into keyed tables and appending to others.

    On restart, Spark replays any batch that was in progress. Each table commits the batch ID together with its rows,
    so batches it has already committed are skipped. Batch IDs are only meaningful within one checkpoint, so the query
    ID is committed too and any other checkpoint is rejected. If the stream ends without processing a batch, missing
    tables are created empty.
    """

    def write_output(
        table: StoredTable, df: DataFrame, commit_label: dict | None
    ) -> None:
        write = table.upsert if isinstance(table, KeyedTable) else table.append
        write(df, commit_label)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit_label = {
            "query": Folder(stream.sparkSession, checkpoint).read_json("metadata")[
                "id"
            ],
            "batch": batch_id,
        }
        last_commits = [table.label() for table, _ in outputs]
        for (table, _), committed in zip(outputs, last_commits):
            if committed is not None and (
                committed["query"] != commit_label["query"]
                or committed["batch"] > batch_id
            ):
                raise DataCheckError(
                    f"{table.folder} is ahead of {checkpoint}; was the checkpoint lost or replaced?"
                )
        with scratch_scope(stream.sparkSession):
            for (table, transform), committed in zip(outputs, last_commits):
                if committed != commit_label:
                    write_output(table, transform(batch_df), commit_label)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    writer.option("checkpointLocation", str(checkpoint)).start().awaitTermination()
    for table, transform in outputs:
        if not table.exists():
            write_output(
                table,
                transform(
                    create_local_dataframe(stream.sparkSession, [], stream.schema)
                ),
                None,
            )


def create_totals_table(
    spark: SparkSession, path: Location, keys: Sequence[str]
) -> KeyedTable:
    """Create a running-totals table whose upserts sum all non-key columns."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *[F.sum(name).alias(name) for name in df.columns if name not in keys]
        )

    return KeyedTable(spark, path, keys, sum_by_key)
