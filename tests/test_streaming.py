"""Streaming tests. Recovery tests fail a stream between the sink write and the checkpoint commit, then restart it."""

import datetime
import os
from collections.abc import Callable

import pytest
from pyspark.errors import StreamingQueryException
from halfstar.sources.dataset import FEED_SCHEMA
from halfstar.sources.folders import VersionedFolder
from halfstar.sources.tables import StoredTable
from halfstar.streaming.batches import read_feed, run_micro_batches
from halfstar.streaming.ingest import DeliveryLoader, FeedLoader
from halfstar.streaming.monitors import GenrePopularityMonitor, ItemBiasMonitor
from tests.comparison import collect_sorted_rows
from tests.samples import (
    DAY,
    START_OF_2000,
    START_OF_2022,
    make_catalogue_df,
    make_ratings_df,
    write_lines,
    write_parquet,
)

NOW = START_OF_2022
NEW_YEAR = datetime.date(2022, 1, 1)


@pytest.fixture
def run_with_a_stop(monkeypatch):
    original_commit = VersionedFolder.commit

    def commit_then_fail(folder, version, manifest, label=None):
        original_commit(folder, version, manifest, label)
        if label and label.get("batch") == 1:
            raise RuntimeError("stopped in the second batch")

    def fail_and_restart(job: Callable[[], None]) -> None:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="second batch"
        ):
            patch.setattr(VersionedFolder, "commit", commit_then_fail)
            job()
        job()

    return fail_and_restart


@pytest.fixture
def feed_of(spark, tmp_path):
    def make_feed(*batches):
        (tmp_path / "feed").mkdir()
        for batch_index, rows in enumerate(batches):
            write_parquet(
                tmp_path / "feed" / f"{batch_index}.parquet", rows, FEED_SCHEMA
            )
        return read_feed(spark, tmp_path / "feed", files_per_batch=1)

    return make_feed


def test_delivered_lines_are_loaded_or_quarantined_exactly_once(
    spark, tmp_path, run_with_a_stop
):
    # The malformed lines are synthetic test data.
    write_lines(tmp_path / "in/delivery=007/a.dat", ["1::1::4::9", "1::1::4::9", ""])
    write_lines(tmp_path / "in/delivery=bad/a.dat", ["user::item::rating::ts"])
    loader = DeliveryLoader(spark, tmp_path / "out")
    run_with_a_stop(lambda: loader.run(tmp_path / "in", files_per_batch=1))
    backdated_file = write_lines(tmp_path / "in/delivery=007/old.dat", ["2::1::0.5::3"])
    os.utime(backdated_file, (START_OF_2000, START_OF_2000))
    loader.run(tmp_path / "in")
    assert collect_sorted_rows(loader.summary()) == [
        ("007", 3, 1, 8.5, 3, 9),
        ("bad", 0, 1, 0.0, None, None),
    ]
    assert collect_sorted_rows(loader.quarantine.read()) == [
        ("007", "", "field_count"),
        ("bad", "user::item::rating::ts", "user_id"),
    ]


def test_drops_duplicates_and_quarantines_late_and_invalid_rows(
    spark, tmp_path, feed_of, run_with_a_stop
):
    rating = (1, 10, 4.0, NOW)
    future_rating = (2, 99, 1.0, NOW + 900 * DAY)
    feed = feed_of(
        [
            (*rating, NOW),
            (*rating, NOW),
            (*future_rating, NOW),
            (None, 10, 4.0, NOW, NOW),
        ],
        [
            (*rating, NOW + 7 * DAY),
            (1, 10, 4.5, NOW, NOW + 7 * DAY),
            (*future_rating, NOW + 50 * DAY),
        ],
        [(3, 10, 2.0, NOW, NOW + 7 * DAY + 1)],
    )
    loader = FeedLoader(spark, tmp_path / "out")
    run_with_a_stop(lambda: loader.run(feed, make_catalogue_df(spark)))
    assert collect_sorted_rows(loader.ratings.read()) == [
        (*rating, "Alpha", "Comedy"),
        (1, 10, 4.5, NOW, "Alpha", "Comedy"),
        (*future_rating, None, None),
    ]
    assert collect_sorted_rows(
        loader.quarantine.read().select("user_id", "reason")
    ) == [(None, "invalid"), (3, "late")]


def test_incremental_item_biases_match_batch_fit_on_history_and_feed(
    spark, tmp_path, feed_of, run_with_a_stop
):
    feed = feed_of(
        [(1, 2, 5.0, 1, NOW), (1, 3, 4.0, NOW, NOW)],
        [(1, 2, 5.0, 1, NOW), (1, 4, 0.0, NOW, NOW)],
    )
    history = make_ratings_df(spark, [(1, 1, 1.0, 1), (1, 2, 2.5, 1), (1, 5, None, 1)])
    monitor = ItemBiasMonitor(spark, tmp_path / "out")
    history_per_run = iter(
        [history, history.where("raise_error('the history was read again') IS NULL")]
    )
    run_with_a_stop(lambda: monitor.run(next(history_per_run), feed))
    assert collect_sorted_rows(monitor.read()) == [
        (1, 1, 1.0, -2.5 / 3),
        (2, 3, 12.5 / 3, 2 / 5),
        (3, 1, 4.0, 0.5 / 3),
    ]


def test_each_rating_is_in_seven_sliding_windows(
    spark, tmp_path, feed_of, run_with_a_stop
):
    feed = feed_of(
        [(1, 10, 1.0, NOW - 1, NOW), (1, 99, 2.0, NOW, NOW)],
        [(1, 20, 4.0, NOW, NOW + 7 * DAY), (1, 20, 5.0, NOW, NOW + 7 * DAY + 1)],
    )
    monitor = GenrePopularityMonitor(spark, tmp_path / "out")
    run_with_a_stop(lambda: monitor.run(feed, make_catalogue_df(spark)))
    windows = {
        ((NEW_YEAR - start).days, genres): (n, mean)
        for start, genres, n, mean in monitor.read().collect()
    }
    assert windows == {
        (0, "Comedy"): (1, 4.0),
        **{(days_ago, "Comedy"): (2, 2.5) for days_ago in range(1, 7)},
        (7, "Comedy"): (1, 1.0),
        **{(days_ago, "0"): (1, 2.0) for days_ago in range(7)},
    }


def test_rejects_resuming_table_from_different_checkpoint(spark, tmp_path, feed_of):
    feed = feed_of([(1, 1, 1.0, NOW, NOW)], [(2, 2, 2.0, NOW, NOW)])
    outputs = [(StoredTable(spark, tmp_path / "table"), lambda batch: batch)]
    run_micro_batches(feed, outputs, tmp_path / "checkpoint")
    with pytest.raises(StreamingQueryException, match="is ahead of"):
        run_micro_batches(feed, outputs, tmp_path / "another checkpoint")


def test_rejects_new_checkpoint_even_after_single_batch(spark, tmp_path, feed_of):
    feed_of([(1, 1, 1.0, NOW, NOW)])
    feed = read_feed(spark, tmp_path / "feed")
    table = StoredTable(spark, tmp_path / "table")
    outputs = [(table, lambda batch: batch.select("user_id"))]
    run_micro_batches(feed, outputs, tmp_path / "checkpoint")
    write_parquet(tmp_path / "feed/new.parquet", [(2, 2, 2.0, NOW, NOW)], FEED_SCHEMA)
    with pytest.raises(StreamingQueryException, match="lost or replaced"):
        run_micro_batches(feed, outputs, tmp_path / "another checkpoint")
    run_micro_batches(feed, outputs, tmp_path / "checkpoint")
    assert collect_sorted_rows(table.read()) == [(1,), (2,)]


def test_deduplication_reads_only_day_partitions_in_batch(spark, tmp_path, feed_of):
    old_ts = NOW - 90 * DAY
    feed = feed_of([(1, 10, 1.0, old_ts, old_ts), (2, 10, 2.0, NOW, NOW)])
    loader = FeedLoader(spark, tmp_path / "out")
    loader.run(feed, make_catalogue_df(spark))
    (old_file,) = (tmp_path / "out/ratings").glob(f"*/part={old_ts // DAY}/*.parquet")
    old_file.write_text("made up for the test: opening this file would fail")

    write_parquet(
        tmp_path / "feed/new.parquet",
        [(2, 10, 2.0, NOW, NOW), (3, 10, 3.0, NOW, NOW)],
        FEED_SCHEMA,
    )
    loader.run(feed, make_catalogue_df(spark))
    assert collect_sorted_rows(
        loader.ratings.read_parts([NOW // DAY]).select("user_id")
    ) == [(2,), (3,)]


def test_stream_without_files_produces_empty_tables(spark, tmp_path, feed_of):
    loader = FeedLoader(spark, tmp_path / "out")
    loader.run(feed_of(), make_catalogue_df(spark))
    assert loader.ratings.read().count() == loader.quarantine.read().count() == 0
