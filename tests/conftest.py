import os
import re
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from cardcensus import build_session
from cardcensus.jobs import Job, discover_jobs
from cardcensus.session import session_settings
from cardcensus.sources.schemas import CORE_TABLES, FEEDS
from tests.hostile import write_edge_case_warehouse
from tests.support import LARGE_DATA_SETTINGS, get_physical_plan, sample, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Thousands of small queries generate more code than the default JVM code cache holds.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Far from UTC and with daylight saving, to expose jobs that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def hostile(spark, tmp_path_factory):
    return write_edge_case_warehouse(tmp_path_factory.mktemp("hostile"))


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        **dict.fromkeys([*CORE_TABLES, *FEEDS, "audit_logs"], [])
    )


@pytest.fixture(
    scope="session",
    params=os.environ.get("TEST_WAREHOUSES", "sf0.01 odd hostile empty").split(),
)
def location(request, hostile, empty):
    """Return the path of each test warehouse that jobs must handle."""
    warehouse_dir = {"hostile": hostile, "empty": empty}.get(request.param) or sample(
        request.param
    )
    if request.param == "odd" and not Path(warehouse_dir).exists():
        pytest.skip("There is no sample with odd rows.")
    return warehouse_dir


@pytest.fixture(scope="session")
def result_of(request, spark, location, hostile):
    """Yield a function returning a job's result for ``location``. The edge-case warehouse uses large-data settings.

    Jobs mostly wait on small data, so all jobs are submitted concurrently when many tests are selected.
    """

    def run_job(job: Job, session: SparkSession) -> pa.Table:
        with session_settings(
            session, LARGE_DATA_SETTINGS if location == hostile else {}
        ):
            df = job(session, location)
            assert not re.search(
                "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(df)
            )
            return df.toArrow()

    @cache
    def submit_job(job: Job) -> Future:
        return pool.submit(run_job, job, spark.newSession())

    pool = ThreadPoolExecutor(6)
    jobs = discover_jobs().values()
    if (
        sum("result_of" in item.fixturenames for item in request.session.items)
        > len(jobs) / 2
    ):
        for job in jobs:
            submit_job(job)
    yield lambda job: submit_job(job).result()
    pool.shutdown(cancel_futures=True)
