"""Helpers for building test data and comparing results."""

import math
import os
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.operators.cleaning import clean_sales
from tillroll.schema import LINE_SCHEMA


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def line(**changes) -> dict:
    """Return a default sales line with fields overridden by ``changes``."""
    return {
        "invoice_no": "1",
        "stock_code": "A",
        "description": "MUG",
        "quantity": 1,
        "invoice_ts": datetime(2023, 1, 2, 9),
        "unit_price": 1.0,
        "customer_id": "c",
        "country": "France",
        **changes,
    }


def make_arrow_table(rows, schema=LINE_SCHEMA) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_lines_df(spark, rows, schema=LINE_SCHEMA):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema).repartition(3)


def make_sales_df(spark, rows):
    return clean_sales(make_lines_df(spark, rows))


def write_table(folder: Path, name: str, rows, schema=LINE_SCHEMA) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def collect_rows(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def in_any_order(rows) -> list[tuple]:
    def sort_key(row):
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run DuckDB SQL with each Parquet table in ``folder`` registered as a view."""
    # Disable spilling so that a runaway query fails instead of filling the disk.
    with duckdb.connect(
        config={"temp_directory": "", "memory_limit": "8GB"}
    ) as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected, tolerance: float = 0.0) -> None:
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if tuple(actual_row) == tuple(expected_row):
            continue
        for a, b in zip(actual_row, expected_row, strict=True):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-14, abs_tol=tolerance), (
                    actual_row,
                    expected_row,
                )
            else:
                assert a == b, (actual_row, expected_row)


def assert_matches_sql(df, sql: str, folder: str, ordered=False, tolerance=0.0) -> None:
    """Assert that ``df`` has the same column names, types and rows as the SQL result."""
    actual = df.toArrow()
    expected = run_sql(sql, folder)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    normalize = list if ordered else in_any_order
    actual_rows, expected_rows = (
        normalize(zip(*table.to_pydict().values())) for table in (actual, expected)
    )
    assert_same_rows(actual_rows, expected_rows, tolerance)


@contextmanager
def settings(spark, values: dict):
    """Temporarily override the Spark session config, restoring it on exit."""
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


# Disable auto-broadcast and partition coalescing so small tables are planned like large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_final_plan(df) -> str:
    """Execute ``df`` and return the final physical plan after adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]
