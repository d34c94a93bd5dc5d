"""Tests for the streaming jobs with out-of-order data, restarts and replayed micro-batches."""

from __future__ import annotations

import json
import os
import random
import time
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from parcelwise.feature_spec import FEATURES
from parcelwise.operators import reloads
from parcelwise.plans import streams
from parcelwise.sources import keyed
from parcelwise.sources.schemas import SCHEMAS, to_ddl
from parcelwise.sources.tables import read_table, read_tables, table_path
from parcelwise.streaming import requests, reviews, sinks
from parcelwise.streaming.runner import stream_table
from parcelwise.streaming.sinks import get_output_folder
from tests.small_market import at
from tests.support import (
    create_arrow_table,
    assert_rows,
    assert_same_rows,
    run_reference_query,
    create_df,
    read_input_rows,
)


class LandingZone:
    """An input directory where streaming tables arrive file by file and static tables are symlinked to the source."""

    def __init__(self, root_dir: Path, source_dir: str, *streaming_tables: str):
        root_dir.mkdir()
        self.data_dir = str(root_dir)
        for table_name in SCHEMAS:
            path = Path(table_path(root_dir, table_name))
            if table_name in streaming_tables:
                path.mkdir()
            else:
                path.symlink_to(table_path(source_dir, table_name))

    def deliver(self, table_name: str, rows: list, days_old: int = 0) -> None:
        table_dir = Path(table_path(self.data_dir, table_name))
        staging_file = table_dir / "_staged"
        pq.write_table(
            create_arrow_table(rows, to_ddl(SCHEMAS[table_name])), staging_file
        )
        os.utime(staging_file, (time.time(), time.time() - days_old * 86_400))
        staging_file.rename(table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for file in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        file.unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (streams.score_request_stream, "scoring_requests", "score_request_stream"),
        (streams.score_stream_reload, "scoring_requests", "score_stream_reload"),
        (streams.stream_daily_scoring, "scoring_requests", "stream_daily_scoring"),
        (streams.stream_seller_history, "order_items", "seller_history"),
        (streams.stream_state_reviews, "order_reviews", "stream_state_reviews"),
    ],
)
def test_result_is_independent_of_arrival_order_file_age_and_restarts(
    spark, tiny_dir, tmp_path, job, table, statement
):
    rows = read_input_rows(tiny_dir, table)
    rows += rows[:50]
    random.Random(3).shuffle(rows)
    landing = LandingZone(tmp_path / "in", tiny_dir, table)
    output_dir = tmp_path / "out"

    landing.deliver(table, rows[0::3])
    job(spark, landing.data_dir, str(output_dir))
    landing.deliver(table, rows[1::3], days_old=30)
    assert_same_rows(
        job(spark, landing.data_dir, str(output_dir)),
        run_reference_query(statement, landing.data_dir),
    )

    delete_last_commit(output_dir)
    landing.deliver(table, rows[2::3], days_old=15_000)
    assert_same_rows(
        job(spark, landing.data_dir, str(output_dir)),
        run_reference_query(statement, landing.data_dir),
    )


def test_state_reviews_keep_max_score_across_batches(spark, small_dir, tmp_path):
    landing = LandingZone(tmp_path / "in", small_dir, "order_reviews")
    for scores, expected in [
        ((1, None), ("SP", 1, 1, 1)),
        ((5,), ("SP", 1, 5, 0)),
        ((2, 5), ("SP", 1, 5, 0)),
    ]:
        landing.deliver(
            "order_reviews",
            [{"order_id": "o1", "review_score": score} for score in scores],
        )
        assert_rows(
            streams.stream_state_reviews(
                spark, landing.data_dir, str(tmp_path / "out")
            ),
            [expected],
        )


@pytest.mark.parametrize(
    ("job", "table", "statement", "change"),
    [
        (
            streams.stream_seller_history,
            "order_items",
            "seller_history",
            {"order_item_id": 1, "seller_id": "new"},
        ),
        (
            streams.stream_state_reviews,
            "order_reviews",
            "stream_state_reviews",
            {"review_score": 6},
        ),
    ],
)
def test_single_row_batch_rewrites_one_bucket(
    spark, tiny_dir, tmp_path, job, table, statement, change
):
    landing = LandingZone(tmp_path / "in", tiny_dir, table)
    output_dir = tmp_path / "out"
    landing.deliver(table, read_input_rows(tiny_dir, table))
    job(spark, landing.data_dir, str(output_dir))
    old_mtimes = {
        path: path.stat().st_mtime_ns for path in output_dir.rglob("bucket=*")
    }

    order_id = (
        run_reference_query("order_features", tiny_dir)
        .drop_null()["order_id"][0]
        .as_py()
    )
    landing.deliver(table, [{"order_id": order_id, **change}])
    assert_same_rows(
        job(spark, landing.data_dir, str(output_dir)),
        run_reference_query(statement, landing.data_dir),
    )
    new_mtimes = {
        path: path.stat().st_mtime_ns for path in output_dir.rglob("bucket=*")
    }
    assert (
        len(old_mtimes) == keyed.MIN_BUCKETS == len(new_mtimes) - 1
        and old_mtimes.items() <= new_mtimes.items()
    )


def test_log_compaction_does_not_drop_or_duplicate_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "LOG_SPANS", (4, 2))
    monkeypatch.setattr(sinks, "VERSIONS_KEPT_FOR_READERS", 1)
    output_folder = get_output_folder(spark, str(tmp_path))
    for batch_id in range(11):
        sinks.append_to_log(
            output_folder,
            "log",
            spark.range(batch_id, batch_id + 1, 1, 1),
            batch_id,
            {},
        )
    assert_rows(
        sinks.read_log(get_output_folder(spark, str(tmp_path)), "log", "id bigint"),
        [(n,) for n in range(11)],
    )
    assert [version.number for version in output_folder.versions()] == [10, 9, 7, 3]


def test_request_deduplication_uses_rocksdb_in_default_session(
    spark, tiny_dir, tmp_path
):
    default_session = spark.newSession()
    assert "RocksDB" not in default_session.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
    streams.stream_daily_scoring(default_session, tiny_dir, str(tmp_path))
    assert "RocksDB" in (tmp_path / "checkpoint" / "offsets" / "0").read_text()


def test_unreferenced_invalid_model_is_never_loaded(spark, tiny_dir, tmp_path):
    landing = LandingZone(tmp_path / "in", tiny_dir, "model_runs")
    runs = read_input_rows(tiny_dir, "model_runs")
    landing.deliver(
        "model_runs",
        [*runs, {**runs[0], "run_name": "foreign", "feature_cols": ["shoe_size"]}],
    )
    assert_same_rows(
        streams.score_stream_reload(spark, landing.data_dir),
        run_reference_query("score_stream_reload", tiny_dir),
    )


def test_superseded_bucket_cleanup_preserves_data(
    spark, tiny_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "VERSIONS_KEPT_FOR_READERS", 2)
    landing = LandingZone(tmp_path / "in", tiny_dir, "order_reviews")
    output_dir = str(tmp_path / "out")
    rng = random.Random(4)
    rows = read_input_rows(tiny_dir, "order_reviews")
    for n_rows in (300, 300, 300, 1, 1, 1):
        updated_rows = [
            {**row, "review_score": rng.randint(1, 5)}
            for row in rng.sample(rows, n_rows)
        ]
        landing.deliver("order_reviews", updated_rows)

    stream_df = stream_table(
        spark, landing.data_dir, "order_reviews", files_per_batch=1
    )
    static_dfs = read_tables(spark, tiny_dir, "market_orders", "customers")
    reviews.start_state_reviews(stream_df, *static_dfs, output_dir).awaitTermination()
    expected = run_reference_query("stream_state_reviews", landing.data_dir)
    assert_same_rows(reviews.read_state_reviews(spark, output_dir), expected)
    assert (
        min(
            version.number
            for version in get_output_folder(spark, output_dir).versions()
        )
        == 2
    )


def test_stream_starts_with_empty_source_directory(spark, tiny_dir, tmp_path):
    landing = LandingZone(tmp_path / "in", tiny_dir, "scoring_requests")
    assert_rows(streams.score_request_stream(spark, landing.data_dir), [])
    assert_rows(streams.stream_daily_scoring(spark, landing.data_dir), [])


def test_models_reload_without_query_restart(spark, tiny_dir, tmp_path):
    body = json.dumps(dict.fromkeys(FEATURES, 1))
    landing = LandingZone(
        tmp_path / "in", tiny_dir, "scoring_requests", "model_reloads"
    )
    output_dir = str(tmp_path / "out")
    landing.deliver("model_reloads", [])

    def read_control_tables():
        return tuple(
            read_table(spark, landing.data_dir, name)
            for name in ("model_runs", "model_reloads")
        )

    stream_df = stream_table(spark, landing.data_dir, "scoring_requests")
    query = requests.start_scoring_with_reloads(
        stream_df, read_control_tables, "4layer", output_dir, "0 seconds"
    )
    try:
        for i, run_name in enumerate(["Wide", "wide", "gone"]):
            event_time = at("01-01") + timedelta(days=i)
            landing.deliver("model_reloads", [(i, event_time, run_name)])
            landing.deliver("scoring_requests", [(i, event_time, body)])
            query.processAllAvailable()
    finally:
        query.stop()

    responses_df = requests.read_reload_responses(spark, output_dir).drop(
        "prediction_delivery_days"
    )
    assert_rows(responses_df, [(0, "4layer", None), (1, "wide", 1), (2, "wide", 1)])
    failed_reloads_df = (
        get_output_folder(spark, output_dir)
        .read("failed_reloads")
        .select("reload_id", "run_name")
    )
    assert_rows(failed_reloads_df, [(0, "Wide"), (2, "gone")])


@pytest.mark.parametrize("short_schedule", [200, 1])
def test_assigns_active_reload_for_short_and_long_schedules(
    spark, settings, monkeypatch, short_schedule
):
    monkeypatch.setattr(reloads, "SHORT_SCHEDULE", short_schedule)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    reload_time = at("03-11 02:30:00.000001")
    commands = [
        (7, reload_time, "b"),
        (3, reload_time, "a"),
        (9, reload_time, "A"),
        (1, at("04-01"), None),
    ]
    runs_df = create_df(spark, [("a",), ("b",), ("4layer",)], "run_name string")
    request_times = [
        at("03-11 02:30"),
        reload_time,
        at("03-11 03:00"),
        at("04-01"),
        at("12-31"),
    ]
    assigned_df = reloads.with_active_reload(
        create_df(
            spark,
            enumerate(request_times),
            "request_id bigint, received_at timestamp_ntz",
        ),
        reloads.successful_reloads(
            create_df(spark, commands, "model_reloads"), runs_df
        ),
    )
    assert_rows(
        assigned_df.drop("received_at"),
        [(0, None, None), (1, 7, "b"), (2, 7, "b"), (3, 1, "4layer"), (4, 1, "4layer")],
    )
