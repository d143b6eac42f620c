"""SQL warehouse tables. Executors read and write the rows over JDBC; the driver only runs SQL statements."""

import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import (
    AbstractContextManager,
    closing,
    contextmanager,
    nullcontext,
    suppress,
)
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from panelmill.errors import CheckFailed, log
from panelmill.functions.text import quote_identifier
from panelmill.sources import postgres
from panelmill.sources.scratch import is_local_session
from panelmill.spec import Names, as_list

SCRATCH_WAREHOUSE_SETTING = "spark.panelmill.scratchWarehouse.url"
LOAD_ATTEMPTS = 3
JDBC_BATCH_SIZE = 10_000
LEAST_ROWS_PER_CONNECTION = 25_000
SAMPLE_ROWS_PER_PARTITION = 400


@dataclass(frozen=True)
class Warehouse:
    """Database connection settings. ``options`` holds Spark JDBC options, including credentials, and is not printed."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8


def _connect(spark: SparkSession, url: str, options: Mapping[str, str]):
    properties = spark._jvm.java.util.Properties()
    for name, value in options.items():
        properties.setProperty(name, value)
    return spark._jvm.java.sql.DriverManager.getConnection(url, properties)


def execute(spark: SparkSession, warehouse: Warehouse, *statements: str) -> None:
    """Run SQL statements in one transaction."""
    with closing(_connect(spark, warehouse.url, warehouse.options)) as connection:
        connection.setAutoCommit(False)
        try:
            with closing(connection.createStatement()) as cursor:
                for statement in statements:
                    cursor.executeUpdate(statement)
        except BaseException:
            connection.rollback()
            raise
        connection.commit()


def read_jdbc_query(spark: SparkSession, warehouse: Warehouse, sql: str) -> DataFrame:
    """Push a query down to the database. The result is read over a single connection, so it should be small."""
    return spark.read.jdbc(
        warehouse.url, f"({sql}) answer", properties=dict(warehouse.options)
    )


def _count_rows(spark: SparkSession, warehouse: Warehouse, table: str) -> int:
    return read_jdbc_query(
        spark, warehouse, f"SELECT COUNT(*) AS row_count FROM {table}"
    ).first()[0]


def _estimate_partition_bounds(
    spark: SparkSession, warehouse: Warehouse, table: str, columns: Sequence[str]
) -> list[tuple]:
    """Sample ``columns`` for range bounds that give balanced partitions, each large enough to justify a connection."""
    row_count = _count_rows(spark, warehouse, table)
    coalesce_factor = math.ceil(
        warehouse.connections * LEAST_ROWS_PER_CONNECTION / max(row_count, 1)
    )
    num_partitions = math.ceil(warehouse.connections / coalesce_factor)
    if num_partitions == 1:
        return []
    sample_sql = f"SELECT {', '.join(columns)} FROM {table} WHERE RANDOM() < {SAMPLE_ROWS_PER_PARTITION * num_partitions / row_count:e}"
    sample = [
        row
        for row in read_jdbc_query(spark, warehouse, sample_sql).collect()
        if math.isfinite(sum(filter(None, row)))
    ]
    sample.sort(
        key=lambda row: [-math.inf if value is None else value for value in row]
    )
    return list(
        dict.fromkeys(
            sample[len(sample) * i // num_partitions]
            for i in range(1, num_partitions)
            if sample
        )
    )


def _build_upper_bound_predicate(columns: Sequence[str], bound: tuple) -> str:
    """Build a null-safe SQL predicate for ``columns <= bound`` in lexicographic order, nulls first."""
    predicate = "1 = 1"
    for column, value in reversed(list(zip(columns, bound))):
        if value is None:
            predicate = f"({column} IS NULL AND {predicate})"
        else:
            predicate = f"({column} IS NULL OR {column} < {value} OR ({column} = {value} AND {predicate}))"
    return predicate


def read_jdbc_table(
    spark: SparkSession, warehouse: Warehouse, table: str, split_on: Names
) -> DataFrame:
    """Read a table or aliased subquery over parallel connections, range-partitioned on numeric columns.

    Each additional ``split_on`` column breaks ties in the preceding ones, so a skewed value such as one large year
    can span several partitions.
    """
    columns = [quote_identifier(name) for name in as_list(split_on)]
    bound_predicates = [
        "(1 = 0)",
        *[
            _build_upper_bound_predicate(columns, bound)
            for bound in _estimate_partition_bounds(spark, warehouse, table, columns)
        ],
        "(1 = 1)",
    ]
    range_predicates = [
        f"NOT {lower} AND {upper}" for lower, upper in pairwise(bound_predicates)
    ]
    properties = {"fetchsize": str(JDBC_BATCH_SIZE), **warehouse.options}
    return spark.read.jdbc(
        warehouse.url, table, predicates=range_predicates, properties=properties
    )


def overwrite_jdbc_table(
    df: DataFrame,
    warehouse: Warehouse,
    table: str,
    ddl_statements: Sequence[str] = (),
    **options: str,
) -> None:
    """Drop, recreate and load a table. ``df`` should be materialized, because it is also counted.

    If given, ``ddl_statements`` drop and create the table in place of Spark's generated DDL. A task that fails
    just after committing is retried and inserts duplicates, so the row count is validated and the load is retried
    on a mismatch.
    """
    spark = df.sparkSession
    expected_count = df.count()
    defaults = {
        "numPartitions": str(warehouse.connections),
        "batchsize": str(JDBC_BATCH_SIZE),
    }
    properties = {**defaults, **warehouse.options, **options}
    for _ in range(LOAD_ATTEMPTS):
        if ddl_statements:
            execute(spark, warehouse, *ddl_statements)
        df.write.jdbc(
            warehouse.url,
            table,
            mode="append" if ddl_statements else "overwrite",
            properties=properties,
        )
        if (loaded_count := _count_rows(spark, warehouse, table)) == expected_count:
            return
        log.warning(
            "%s received %d rows instead of %d", table, loaded_count, expected_count
        )
    raise CheckFailed(
        f"{table} did not hold its {expected_count} rows after {LOAD_ATTEMPTS} loads"
    )


def overwrite_via_staging(df: DataFrame, warehouse: Warehouse, table: str) -> None:
    """Load a staging table and swap it in, so that a failed load leaves the previous version in place."""
    staging_table = postgres.incoming_table(table)
    if warehouse.url.startswith(postgres.URL_PREFIX):
        ddl_statements, swap_statements = postgres.replacement(df, table)
        overwrite_jdbc_table(df, warehouse, staging_table, ddl_statements)
    else:
        overwrite_jdbc_table(df, warehouse, staging_table)
        # Not every database supports DROP TABLE IF EXISTS, so make sure the target exists first.
        df.limit(0).write.jdbc(
            warehouse.url, table, mode="ignore", properties=dict(warehouse.options)
        )
        rename_sql = (
            "RENAME TABLE {} TO {}"
            if warehouse.url.startswith("jdbc:derby:")
            else "ALTER TABLE {} RENAME TO {}"
        )
        swap_statements = [
            f"DROP TABLE {table}",
            rename_sql.format(staging_table, table.rpartition(".")[2]),
        ]
    execute(df.sparkSession, warehouse, *swap_statements)


@contextmanager
def _in_memory_derby(spark: SparkSession) -> Iterator[Warehouse]:
    base_url = f"jdbc:derby:memory:panelmill_{uuid.uuid4().hex}"
    warehouse = Warehouse(f"{base_url};create=true")

    def run_admin_action(action: str) -> None:
        # Derby raises an exception even when a shutdown or drop succeeds.
        with suppress(Py4JJavaError):
            _connect(spark, f"{base_url};{action}=true", {})

    # Table-level locking serializes the tasks, which loads twice as fast as contending for the table's last page.
    # The setting takes effect after a database restart.
    lock_settings = {
        "derby.storage.rowLocking": "false",
        "derby.locks.waitTimeout": "3600",
    }
    execute(
        spark,
        warehouse,
        *[
            f"CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY{item}"
            for item in lock_settings.items()
        ],
    )
    run_admin_action("shutdown")
    try:
        yield warehouse
    finally:
        run_admin_action("drop")


def scratch_warehouse(spark: SparkSession) -> AbstractContextManager[Warehouse]:
    """Return a context manager for a scratch database whose tables are safe to overwrite in trial runs.

    Uses the database configured in `SCRATCH_WAREHOUSE_SETTING`. A local session without that setting
    gets a new in-memory Derby database, which is dropped when the context exits.
    """
    if configured_url := spark.conf.get(SCRATCH_WAREHOUSE_SETTING, None):
        return nullcontext(Warehouse(configured_url))
    if not is_local_session(spark):
        raise ValueError(
            f"executors cannot reach an in-process database; set {SCRATCH_WAREHOUSE_SETTING}"
        )
    return _in_memory_derby(spark)
