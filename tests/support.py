"""Test helpers for comparing results with reference SQL and building small inputs."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgersieve.functions.paths import with_source_date
from ledgersieve.operators.skew import SLICE_ROWS_SETTING

# Force small inputs through the large-data code paths: disable automatic broadcast joins, treat
# keys with three or more rows as skewed, and disable shuffle partition coalescing.
LARGE_DATA_SETTINGS = {
    SLICE_ROWS_SETTING: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(warehouse: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(warehouse).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return connection.sql(sql).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )


def _same(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_matches_sql(result_df: DataFrame, warehouse: str, sql: str) -> None:
    """Assert that columns and rows match the SQL result, including duplicates, in any row order."""
    actual = result_df.toArrow()
    expected = run_sql(warehouse, sql)
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_same, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples, sorted with nulls last."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def write_file(path: Path, columns: Mapping[str, object] | pa.Table, **options) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path, **options)


def read_rows(warehouse: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{warehouse}/{table_name}.parquet").to_pylist()


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    records = pa.array(list(rows), pa.struct(to_arrow_schema(spark_schema)))
    return spark.createDataFrame(pa.Table.from_struct_array(records), spark_schema)


def create_deliveries_df(
    spark: SparkSession, schema: str, rows_by_folder: Mapping[str, Iterable[tuple]]
) -> DataFrame:
    """Build a deliveries DataFrame, simulating one file per folder."""
    rows = [
        (*row, line_no, f"{folder}/part.parquet")
        for folder, file_rows in rows_by_folder.items()
        for line_no, row in enumerate(file_rows, 1)
    ]
    return with_source_date(
        create_df(spark, f"{schema}, line_no bigint, filename string", rows)
    )


def source_date_of(row: dict) -> str:
    match = re.search("[0-9]{4}-[0-9]{2}-[0-9]{2}", row["filename"])
    return match.group() if match else ""


def date_of(row: dict) -> date | None:
    try:
        return date.fromisoformat(source_date_of(row))
    except ValueError:
        return None


def group_rows(rows: Iterable, key: Callable) -> dict:
    groups = {}
    for row in rows:
        groups.setdefault(key(row), []).append(row)
    return groups


def file_contents(folder: str | Path) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }
