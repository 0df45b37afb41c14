import json

from cardcensus.jobs import read_reference_sql
from cardcensus.plans.monitoring import metrics, report
from tests.support import assert_rows_equal, at, run_sql, read_stored_rows, write_tables


def test_report_matches_individual_summaries(result_of, location):
    timestamps = [
        sample["ts"] for sample in read_stored_rows(location, "metric_samples")
    ]
    expected = (
        [
            (
                "runtime_stats",
                "all",
                "runtime_seconds",
                (max(timestamps) - min(timestamps)).total_seconds(),
            )
        ]
        if timestamps
        else []
    )
    profiles = run_sql(
        location, read_reference_sql(metrics.profile_bottlenecks)
    ).to_pylist()
    sections = {
        "performance_metrics": run_sql(
            location, read_reference_sql(metrics.recent_metric_stats)
        ).to_pylist(),
        "profiling_summary": profiles,
        "bottlenecks": [profile for profile in profiles if profile["is_bottleneck"]],
    }
    for section, rows in sections.items():
        for measure in report.MEASURES[section]:
            non_null_rows = [row for row in rows if row[measure] is not None]
            expected += [
                (section, row["name"], measure, float(row[measure]))
                for row in non_null_rows
            ]
    assert_rows_equal(result_of(report.monitoring_report), expected)


def test_report_is_written_as_single_json_document(spark, tmp_path):
    samples = [
        {"kind": "profile", "name": name, "value": value}
        for name, value in zip("abc", (20.0, 75.0, 5.0))
    ]
    samples.append(
        {"kind": "http", "value": 3.0, "labels": {"method": "GET"}, "ts": at(3724.5)}
    )
    location = write_tables(tmp_path, metric_samples=samples)
    for _ in range(2):
        report.monitoring_report(spark, location, location)

    document = json.loads((tmp_path / report.REPORT_FILENAME).read_text())
    assert document["runtime_stats"] == {
        "runtime_seconds": 3723.5,
        "runtime_formatted": "1:02:03",
        "start_time": "2025-03-01T00:00:01.000000Z",
        "end_time": "2025-03-01T01:02:04.500000Z",
    }
    assert [section["name"] for section in document["bottlenecks"]] == ["b", "a"]
    assert document["counters"] == [
        {"counter": "http_requests_total", "label_1": "GET", "total": 1}
    ]
    buckets = document["histograms"][0]["buckets"]
    assert [tuple(bucket.values()) for bucket in buckets] == list(
        zip(metrics.BUCKET_BOUNDS, [0] * 11 + [1] * 4)
    )
