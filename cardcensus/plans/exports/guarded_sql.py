"""Run user-supplied SQL as validated, read-only, parameterised and logged queries."""

import re
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession

from cardcensus.plans.audit.query_log import screen_statements
from cardcensus.plans.crawl.extract import register_sql_functions
from cardcensus.session import map_concurrently, create_literal_df
from cardcensus.sources.layouts import TEMP_TABLE_PREFIX
from cardcensus.sources.warehouse import Warehouse

LOG_TABLE = "query_log"
LOG_SCHEMA = "started_at TIMESTAMP, statement STRING, seconds DOUBLE, success BOOLEAN, row_count BIGINT"

PREVIEW_ROWS = 10

CARD_COUNT_SQL = """
SELECT coalesce(sum(per_set.n), 0) AS card_count
FROM (SELECT set_id, count(*) AS n FROM cards GROUP BY set_id) AS per_set
JOIN card_sets ON card_sets.id = per_set.set_id
JOIN category_years ON category_years.id = card_sets.year_id
JOIN categories ON categories.id = category_years.category_id
WHERE categories.name = :sport AND category_years.year BETWEEN :first_year AND :last_year
"""

# The last binding is a SQL injection attempt, showing that parameters are always treated as literals.
EXAMPLE_BINDINGS = (
    ("Baseball", 1990, 1999),
    ("Hockey", 2000, 2009),
    ("Baseball' OR '1'='1", 1990, 1999),
)

# Spark commands such as SET and ADD JAR contain no forbidden keyword, so also require a leading query keyword.
_QUERY_START = re.compile(r"[\s(]*(SELECT|WITH|FROM|VALUES|TABLE)\b", re.IGNORECASE)
# Matches nodes in the analysed plan's JSON that call arbitrary Java methods or launch external processes.
_EXTERNAL_CODE_PATTERN = re.compile(
    r'"class":"[\w.]+\.(CallMethodViaReflection|TryReflect|ScriptTransformation)"'
)
# Warehouse views have unqualified names. Anything shared across sessions is qualified by a catalog or database.
_EXTERNAL_TABLE_PATTERN = re.compile(
    rf'\.AliasIdentifier","name":"(?!{TEMP_TABLE_PREFIX})((?:[^"\\]|\\.)*)","qualifier":(?!\[\])'
)


class RefusedStatement(ValueError):
    """Raised when a statement fails validation and is not executed."""


@dataclass(frozen=True)
class QueryResult:
    rows: DataFrame
    row_count: int
    preview: list[Row]


def run_query(
    warehouse: Warehouse, statement: str, parameters: Mapping[str, object] | None = None
) -> QueryResult:
    """Run a query with ``:name`` parameters against the warehouse tables, and log it whether it succeeds or fails.

    Queries can't reference files or other tables, call Java methods or launch processes. This validation
    doesn't replace storage-level access control or limit query cost.
    """
    spark = warehouse.spark
    started_at = datetime.now(UTC)
    timer_start = time.perf_counter()
    row_count = None
    try:
        _validate_statement(spark, statement)
        df = _create_isolated_session(warehouse, statement).sql(
            statement, args=dict(parameters or {})
        )
        plan = df._jdf.queryExecution().analyzed().toJSON()
        if violation := _EXTERNAL_CODE_PATTERN.search(plan):
            raise RefusedStatement(
                f"The statement would run foreign code: {violation[1]}"
            )
        if violation := _EXTERNAL_TABLE_PATTERN.search(plan):
            raise RefusedStatement(
                f"The statement names a table outside the warehouse: {violation[1]}"
            )
        head = df.take(PREVIEW_ROWS + 1)
        row_count = df.count() if len(head) > PREVIEW_ROWS else len(head)
        return QueryResult(df, row_count, head[:PREVIEW_ROWS])
    finally:
        log_entry = (
            started_at,
            statement,
            time.perf_counter() - timer_start,
            row_count is not None,
            row_count,
        )
        warehouse.table(LOG_TABLE).append(
            create_literal_df(spark, [log_entry], LOG_SCHEMA), blind=True
        )


def guarded_sql_read(
    spark: SparkSession,
    location: str,
    out: str | None = None,
    bindings: Sequence[tuple[str, int, int]] = EXAMPLE_BINDINGS,
) -> DataFrame:
    """Count the cards for each (sport, first year, last year) binding using ``run_query``."""
    warehouse = Warehouse.branch(spark, location, out)

    def count_cards(binding: tuple[str, int, int]) -> tuple:
        result = run_query(
            warehouse,
            CARD_COUNT_SQL,
            dict(zip(("sport", "first_year", "last_year"), binding)),
        )
        return *binding, result.preview[0].card_count

    schema = "sport STRING, first_year INT, last_year INT, card_count BIGINT"
    return create_literal_df(
        spark, map_concurrently(spark, count_cards, bindings), schema
    )


def _create_isolated_session(warehouse: Warehouse, statement: str) -> SparkSession:
    """Create a session with only the tables the statement references, isolated from the caller's temp views."""
    session = warehouse.spark.newSession()
    tokens = set(re.findall(r"\w+", statement.lower()))
    session.conf.set("spark.sql.session.timeZone", "UTC")
    session.conf.set("spark.sql.runSQLOnFiles", "false")
    isolated_warehouse = Warehouse(session, warehouse.location, warehouse.source.path)
    for name in isolated_warehouse.possible_names() & tokens:
        if (table := isolated_warehouse.table(name)).exists:
            table.read().createTempView(name)
    if "report_links" in tokens:
        register_sql_functions(session)
    return session


def _validate_statement(spark: SparkSession, statement: str) -> None:
    result = screen_statements(
        create_literal_df(spark, [(statement,)], "message STRING")
    ).first()
    if not result.allowed:
        details = {name: value for name, value in result.asDict().items() if value}
        raise RefusedStatement(f"The statement was refused: {details}")
    if not _QUERY_START.match(statement):
        raise RefusedStatement(
            "The statement must begin with SELECT, WITH, FROM, VALUES or TABLE."
        )
