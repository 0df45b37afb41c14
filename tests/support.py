"""Helpers for building small test warehouses and comparing results."""

import math
import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import NamedTuple
from unittest import mock
from urllib.parse import unquote, urlsplit

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from cardcensus.jobs import read_reference_sql
from cardcensus.operators.skew import ROWS_PER_SALT_SETTING
from cardcensus.sources.schemas import TABLES
from cardcensus.sources.table import Table

START = datetime(2025, 3, 1, tzinfo=UTC)

# Force large-data query plans on small inputs: disable auto-broadcast and partition coalescing, and salt joins.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    ROWS_PER_SALT_SETTING: "2",
}


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def crash_at_write(table_name: str, after: bool = False) -> AbstractContextManager:
    """Simulate a crash just before, or just after, a write to ``table_name`` is committed."""
    original_commit = Table._commit

    def commit_with_crash(table: Table, version) -> None:
        is_target = Path(table.folder.path).name == table_name
        if after or not is_target:
            original_commit(table, version)
        if is_target:
            raise SimulatedCrash(table_name)

    return mock.patch.object(Table, "_commit", commit_with_crash)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def sample(name: str) -> str:
    """Return the path of a sample warehouse, such as 'sf0.01'."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from a declared schema, filling omitted required columns with defaults or sequential IDs."""
    schema = to_arrow_schema(TABLES[table_name].schema)

    def get_default_value(column: pa.Field, row_number: int):
        if pa.types.is_timestamp(column.type):
            return at(row_number)
        if pa.types.is_list(column.type):
            return []
        return {pa.bool_(): True, pa.string(): column.name}.get(column.type, row_number)

    filled_rows = [
        {
            column.name: get_default_value(column, row_number)
            for column in schema
            if not column.nullable
        }
        | row
        for row_number, row in enumerate(rows, start=1)
    ]
    assert all(set(row) <= set(schema.names) for row in filled_rows)
    return pa.Table.from_pylist(
        filled_rows, pa.schema([column.with_nullable(True) for column in schema])
    )


def write_tables(directory: Path, **tables: Iterable[dict]) -> str:
    """Write tables as plain Parquet files and return the directory as a warehouse location."""
    directory.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), directory / f"{table_name}.parquet"
        )
    return str(directory)


def corrupt_files(directory: Path, pattern: str) -> int:
    """Corrupt the matching files so that any job reading one fails. Return the file count."""
    files = list(directory.rglob(pattern))
    for file in files:
        file.write_bytes(b"?" * file.stat().st_size)
    return len(files)


def list_table_files(table: Table) -> set[str]:
    """Return the paths of a table's data files."""
    return (
        {unquote(urlsplit(uri).path) for uri in table.read().inputFiles()}
        if table.exists
        else set()
    )


def count_file_rows(files: Iterable[str]) -> int:
    return sum(pq.read_metadata(file).num_rows for file in files)


def make_df(spark, table_name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def read_stored_rows(location: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{location}/{table_name}.parquet").to_pylist()


def run_sql(location: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the plain Parquet tables in ``location``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(location).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def to_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, optionally selecting only ``columns``."""
    table = _as_arrow(data)
    selected = table.select(columns) if columns else table
    return list(zip(*(column.to_pylist() for column in selected.columns)))


def assert_rows_equal(
    actual: DataFrame | pa.Table | list[tuple],
    expected: Iterable[tuple],
    ordered: bool = False,
) -> None:
    """Assert that rows match, including duplicate counts, comparing floats within a tolerance."""
    actual = actual if isinstance(actual, list) else to_tuples(actual)
    expected = list(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"found {left}, expected {right}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    actual: DataFrame | pa.Table, job: Callable, location: str
) -> None:
    """Assert that the schema and rows match the job's reference SQL, including order if it ends with ORDER BY."""
    sql = read_reference_sql(job)
    actual = _as_arrow(actual)
    expected = run_sql(location, sql)
    assert (
        from_arrow_schema(actual.schema).simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_rows_equal(
        actual, to_tuples(expected), ordered=sql.splitlines()[-1].startswith("ORDER BY")
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan without truncation."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def list_plan_nodes(plan: DataFrame | JavaObject) -> list[JavaObject]:
    """Return a physical plan's nodes in pre-order, excluding subqueries."""
    node = (
        plan._jdf.queryExecution().executedPlan()
        if isinstance(plan, DataFrame)
        else plan
    )
    if node.nodeName() == "AdaptiveSparkPlan":
        return list_plan_nodes(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return list_plan_nodes(node.plan())
    children = node.children()
    return [
        node,
        *(
            descendant
            for i in range(children.size())
            for descendant in list_plan_nodes(children.apply(i))
        ),
    ]


def count_scanned_rows(df: DataFrame) -> int:
    """Run a query and count the rows its Parquet scans read after data skipping."""
    df.collect()
    scans = (
        node
        for node in list_plan_nodes(df)
        if node.nodeName().startswith("Scan parquet")
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def count_shuffled_rows(df: DataFrame) -> int:
    """Run a query and count the shuffle records written."""
    df.collect()
    shuffles = (node for node in list_plan_nodes(df) if node.nodeName() == "Exchange")
    return sum(
        shuffle.metrics().apply("shuffleRecordsWritten").value() for shuffle in shuffles
    )


class Scan(NamedTuple):
    """Number of ``rows`` read from the ``source`` paths during a write to ``target``."""

    source: str
    target: str
    rows: int


@contextmanager
def scans_by_writes() -> Iterator[list[Scan]]:
    """Yield a list that records the Parquet scans of every write inside the ``with`` block."""
    scans = []

    def instrument(write: Callable) -> Callable:
        def record_scans_and_write(
            writer: DataFrameWriter, path: str, **options
        ) -> None:
            writer._df.collect()
            for node in list_plan_nodes(writer._df):
                if node.nodeName().startswith("Scan parquet"):
                    source = str(node.relation().location().rootPaths())
                    scans.append(
                        Scan(
                            source, path, node.metrics().apply("numOutputRows").value()
                        )
                    )
            write(writer, path, **options)

        return record_scans_and_write

    patched_methods = {
        name: instrument(getattr(DataFrameWriter, name)) for name in ("parquet", "save")
    }
    with mock.patch.multiple(DataFrameWriter, **patched_methods):
        yield scans


def _as_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def _sort_key(row: tuple) -> tuple:
    non_floats = (value for value in row if not isinstance(value, float))
    string_keys = [
        str(value.astimezone(UTC)) if isinstance(value, datetime) else repr(value)
        for value in non_floats
    ]
    return string_keys, [value for value in row if isinstance(value, float)]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right
