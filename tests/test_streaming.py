"""Streaming results must match batch results regardless of micro-batch boundaries or restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cardcensus import Warehouse
from cardcensus.plans.monitoring.metrics import metric_counters
from cardcensus.plans.warehouse.loading import REJECTS_TABLE
from cardcensus.streaming import aggregates, audit, records
from cardcensus.streaming.aggregates import METRIC_COUNTERS_AGGREGATE
from cardcensus.streaming.runner import Arrivals
from tests import sequential
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    at,
    corrupt_files,
    sample,
    read_stored_rows,
    to_tuples,
)


class LandingFolder:
    """A landing directory that simulates files arriving in order for a streaming file source."""

    def __init__(self, folder: Path) -> None:
        self.folder, self.files = folder, 0
        folder.mkdir()

    def deliver(self, table: pa.Table) -> None:
        self.files += 1
        # Spark ignores hidden files, so a running stream never reads a partially written file.
        hidden_path = self.folder / f".{self.files}.parquet"
        pq.write_table(table, hidden_path)
        os.utime(hidden_path, (at(self.files).timestamp(),) * 2)
        hidden_path.rename(self.folder / f"{self.files}.parquet")

    def arrivals(self, **options) -> Arrivals:
        return Arrivals(str(self.folder), max_files=1, **options)


def split_feed_with_replays(
    location: str, feed: str, num_batches: int
) -> list[pa.Table]:
    """Split a feed into batches in arrival order, each replaying some rows from the previous batch."""
    table = pq.read_table(f"{location}/{feed}.parquet")
    table = table.sort_by(table.column_names[0])
    offsets = [len(table) * i // num_batches for i in range(num_batches + 1)]
    return [table[max(start - 40, 0) : end] for start, end in pairwise(offsets)]


def expected_rate_limit_decisions(location: str) -> list[tuple]:
    max_event_times, requests = {}, []
    for request_id, row in sorted(
        {row["id"]: row for row in read_stored_rows(location, "audit_logs")}.items()
    ):
        if (
            row["operation"] == "API_QUERY"
            and (client := row["ip_address"]) is not None
        ):
            max_event_times[client] = max(
                max_event_times.get(client, row["created_at"]), row["created_at"]
            )
            requests.append((client, max_event_times[client], request_id))
    decisions = sequential.rate_limit(requests, 100, timedelta(hours=1))
    return [
        (request_id, client, timestamp, admitted)
        for client, timestamp, request_id, admitted, *_ in decisions
    ]


def assert_final_output(actual, job, location: str) -> None:
    if job is audit.stream_rate_limit:
        assert_rows_equal(actual, expected_rate_limit_decisions(location))
    else:
        assert_matches_sql(
            actual,
            metric_counters if job is aggregates.stream_metric_counters else job,
            location,
        )


@pytest.mark.parametrize(
    "job", [aggregates.stream_metric_counters, audit.stream_rate_limit]
)
def test_single_batch_matches_reference(result_of, location, job):
    assert_final_output(result_of(job), job, location)


def test_late_start_updates_session_and_event_time_triggers_timeouts(spark, tmp_path):
    batches = [
        [
            ("revised", "STARTED", 10),
            ("revised", "SUCCESS", 20),
            ("revised", "FAILURE", 5),
            ("left", "STARTED", 0),
        ],
        [("reversed", "PARTIAL", 3600)],
        [
            ("revised", "STARTED", -1),
            ("reversed", "STARTED", 0),
            (None, None, 3600.000001),
        ],
    ]
    landing = LandingFolder(tmp_path / "landing")
    results = []
    for batch_id, batch in enumerate(batches):
        rows = [
            {
                "id": 10 * batch_id + i,
                "run_id": run_id,
                "status": status,
                "created_at": at(second),
            }
            for i, (run_id, status, second) in enumerate(batch)
        ]
        landing.deliver(make_arrow_table("audit_logs", rows))
        sessions_df = audit.stream_operation_sessions(
            spark, tmp_path, tmp_path, landing.arrivals()
        )
        results.append(
            sorted(to_tuples(sessions_df, "run_id", "outcome", "duration_ms"))
        )
    assert (
        results[0]
        == results[1]
        == [("left", "OPEN", None), ("revised", "SUCCESS", 10_000)]
    )
    assert results[2] == [
        ("left", "TIMEOUT", None),
        ("reversed", "PARTIAL", 3_600_000),
        ("revised", "FAILURE", 6000),
    ]


def test_state_holds_only_open_sessions_and_late_events_update_closed_sessions(
    spark, tmp_path
):
    day = 86400
    batches = [
        [
            ("done", "STARTED", 0),
            ("done", "SUCCESS", 1),
            ("slow", "STARTED", day - 5),
            ("again", "STARTED", day),
        ],
        [("running", "STARTED", 30 * day)],
        [
            ("slow", "FAILURE", day + 5),
            ("again", "STARTED", -9 * day),
            ("done", "STARTED", 20 * day),
        ],
        [
            ("again", "PARTIAL", -9 * day + 2),
            ("slow", "SUCCESS", 5),
            ("running", "SUCCESS", 30 * day + 3),
        ],
    ]
    landing = LandingFolder(tmp_path / "landing")
    warehouse = Warehouse(spark, tmp_path)
    states = []
    for batch_id, batch in enumerate(batches):
        rows = [
            dict(zip(("run_id", "status"), event), created_at=at(event[2]))
            for event in batch
        ]
        landing.deliver(
            make_arrow_table(
                "audit_logs",
                [row | {"id": 10 * batch_id + i} for i, row in enumerate(rows)],
            )
        )
        sessions_df = audit.stream_operation_sessions(
            spark, tmp_path, tmp_path, landing.arrivals()
        )
        states.append(
            sorted(
                run_id
                for (run_id,) in to_tuples(
                    warehouse.read(audit.OPEN_SESSIONS_TABLE), "run_id"
                )
            )
        )
    assert states == [["again", "slow"], ["running"], ["running"], []] and not list(
        tmp_path.glob("_streams/*/state")
    )
    expected = [
        ("done", at(0), "SUCCESS", 1000),
        ("slow", at(day - 5), "FAILURE", 10_000),
    ]
    expected += [
        ("again", at(-9 * day), "PARTIAL", 2000),
        ("running", at(30 * day), "SUCCESS", 3000),
    ]
    assert_rows_equal(sessions_df, expected)


def test_client_quota_and_event_time_persist_across_batches(spark, tmp_path):
    landing = LandingFolder(tmp_path / "landing")
    for batch in [{1: 100, 2: 150}, {}, {2: 150, 3: 0, 4: 160}, {5: 209, 6: 210}]:
        request = {"operation": "API_QUERY", "ip_address": "192.0.2.1"}
        landing.deliver(
            make_arrow_table(
                "audit_logs",
                [request | {"id": n, "created_at": at(s)} for n, s in batch.items()],
            )
        )
    decisions_df = audit.stream_rate_limit(
        spark, tmp_path, tmp_path, landing.arrivals(), limit=2, window_seconds=60
    )
    expected = zip(
        range(1, 7),
        map(at, [100, 150, 150, 160, 209, 210]),
        [True, True, False, True, False, True],
    )
    assert_rows_equal(decisions_df.drop("client"), expected)


def test_every_event_is_routed_intact_to_on_time_or_corrections_table(
    spark, as_if_large, hostile, tmp_path
):
    landing = LandingFolder(tmp_path / "landing")
    for batch in split_feed_with_replays(hostile, "audit_logs", 2):
        landing.deliver(batch)
    audit.stream_late_audit_rows(spark, hostile, tmp_path, landing.arrivals())
    warehouse = Warehouse(spark, tmp_path, hostile)
    combined_df = warehouse.read(audit.ON_TIME_TABLE).union(
        warehouse.read(audit.CORRECTIONS_TABLE).drop("stream_time")
    )
    assert_rows_equal(
        combined_df.drop("day"), to_tuples(warehouse.read("audit_logs").distinct())
    )


def test_late_events_are_counted_regardless_of_delay(spark, tmp_path):
    landing = LandingFolder(tmp_path / "landing")
    for event_id, second in [*enumerate([0, 86400, 86401, 1]), (0, 0)]:
        landing.deliver(
            make_arrow_table("audit_logs", [{"id": event_id, "created_at": at(second)}])
        )
    hourly_df = aggregates.stream_audit_levels(
        spark, tmp_path, tmp_path, landing.arrivals()
    )
    assert dict(to_tuples(hourly_df, "window_start", "entries")) == {
        at(0): 2,
        at(86400): 2,
    }


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (aggregates.stream_audit_levels, 2),
        (audit.stream_operation_sessions, 2),
        (audit.stream_rate_limit, 1),
        (audit.stream_late_audit_rows, 1),
    ],
)
def test_batch_reads_only_affected_day_partitions(spark, tmp_path, job, tables):
    def ingest_days(*days: int) -> None:
        base_event = {
            "status": "STARTED",
            "operation": "API_QUERY",
            "ip_address": "192.0.2.1",
        }
        start_events = [
            base_event | {"id": day, "run_id": str(day), "created_at": at(day * 86400)}
            for day in days
        ]
        landing.deliver(make_arrow_table("audit_logs", start_events))
        job(spark, tmp_path, tmp_path, landing.arrivals())

    landing = LandingFolder(tmp_path / "landing")
    ingest_days(0, 10)
    assert corrupt_files(tmp_path, "*=2025_03_01/*.parquet") == tables
    ingest_days(10, 11)


def test_stream_keeps_running_with_processing_time_trigger(spark, tmp_path):
    landing = LandingFolder(tmp_path / "landing")
    warehouse = Warehouse(spark, tmp_path)

    def wait_for_total(total: int) -> None:
        deadline = time.monotonic() + 120
        while (total,) not in to_tuples(
            warehouse.table(
                "metric_counters", METRIC_COUNTERS_AGGREGATE.spec
            ).read_or_empty(),
            "total",
        ):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        source_options = landing.arrivals(every="200 milliseconds")
        future = pool.submit(
            aggregates.stream_metric_counters, spark, tmp_path, tmp_path, source_options
        )
        try:
            for sample_count in (1, 3):
                landing.deliver(
                    make_arrow_table("metric_samples", [{"kind": "db"}] * sample_count)
                )
                wait_for_total(sample_count)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
        assert to_tuples(future.result(), "total") == [(3,)]


def test_stream_fails_to_start_when_checkpoint_is_lost(spark, hostile, tmp_path):
    table = Warehouse(spark, tmp_path).table(
        "metric_counters", METRIC_COUNTERS_AGGREGATE.spec
    )
    table.replace(table.read_or_empty(), batch=0)
    with pytest.raises(RuntimeError, match="is lost"):
        aggregates.stream_metric_counters(spark, hostile, tmp_path)
