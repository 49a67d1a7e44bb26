"""Read and write plain Parquet tables. The URI scheme selects the file system: local, HDFS or an object store."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paxlake.sources.filesystem import Folder
from paxlake.sources.journal import Journal
from paxlake.sources.parquet_table import MONTH_COLUMN, MonthPartitioning, ParquetTable


def read_table(
    spark: SparkSession, uri: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet table. Passing ``schema`` avoids the Spark job that infers it from a file footer."""
    Journal(Folder(spark, uri)).finish_stopped_change()
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(uri)


def overwrite_table(rows: DataFrame, uri: str) -> DataFrame:
    """Overwrite a table and read it back, so that downstream steps do not recompute it.

    The old data stays readable until the new data is fully written, so ``rows`` may be derived from the same table.
    """
    ParquetTable(rows.sparkSession, uri).replace(rows)
    return read_table(rows.sparkSession, uri, rows.schema)


def append_table(rows: DataFrame, uri: str) -> DataFrame:
    """Append to a table, creating it if needed, and return the full table. Preserves event month partitioning."""
    spark = rows.sparkSession
    if Folder(spark, uri).glob(f"{MONTH_COLUMN}=*"):
        ParquetTable(spark, uri, months=MonthPartitioning.of_instant()).append(
            rows.drop(MONTH_COLUMN)
        )
    else:
        rows.write.parquet(uri, mode="append")
    return read_table(spark, uri, rows.schema)


def query_layer(spark: SparkSession, sql: str, /, **tables: str) -> DataFrame:
    """Run a SQL query over stored tables, each given as ``name=uri``.

    The names are CTEs scoped to this query, so the session's existing views are unaffected.
    """
    if not tables:
        raise ValueError("name at least one table to query")
    for name in tables:
        if not name.isidentifier():
            raise ValueError(f"{name!r} cannot be used as a table name")
    ctes = ", ".join(f"`{name}` AS (SELECT * FROM {{table_{name}}})" for name in tables)
    table_dfs = {
        f"table_{name}": read_table(spark, uri) for name, uri in tables.items()
    }
    escaped_sql = sql.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes} (\n{escaped_sql}\n)", **table_dfs)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave executors idle.

    Returns their results in order. If any action fails, the error is raised after all have finished.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
