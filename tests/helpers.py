"""Helpers for building small test tables and comparing results."""

import math
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from rxmill import schemas


def make_arrow_table(schema, rows):
    row_dicts = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples, given a schema or a table name."""
    schema = schemas.TABLE_SCHEMAS[schema] if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_data_dir(path, **tables):
    """Write a data folder with the given rows; omitted tables are written empty."""
    Path(path).mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), f"{path}/{name}.parquet"
        )
    return str(path)


def records(folder, name):
    """Read a table from a data folder as a list of dictionaries."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def to_multiset(rows):
    """Convert a DataFrame or an iterable of rows to a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def run_sql(folder, sql):
    with duckdb.connect() as connection:
        for name in schemas.TABLE_SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(folder, sql):
    return [tuple(row.values()) for row in run_sql(folder, sql).to_pylist()]


def assert_matches_sql(result_df, folder, sql):
    """Assert that column names, types and rows match, including order if the SQL ends in ORDER BY."""
    got, expected = result_df.toArrow(), run_sql(folder, sql)
    assert got.schema.names == expected.schema.names
    assert got.schema.types == expected.schema.types
    got, expected = (
        [tuple(row.values()) for row in t.to_pylist()] for t in (got, expected)
    )
    if not re.search(r"ORDER BY[^()]*\Z", sql):
        got, expected = (
            sorted(rows, key=_non_float_sort_key) for rows in (got, expected)
        )
    assert len(got) == len(expected)
    for got_row, expected_row in zip(got, expected):
        assert all(
            map(_values_match, got_row, expected_row)
        ), f"{got_row} != {expected_row}"


@contextmanager
def side_by_side(check, names):
    """Run ``check`` for each name in a thread pool and yield the futures, keyed by name.

    Small queries spend most of their time waiting, so several can run concurrently.
    """
    pool = ThreadPoolExecutor(4)
    try:
        yield {name: pool.submit(check, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)


def _non_float_sort_key(row):
    return [(value is None, value) for value in row if not isinstance(value, float)]


def _values_match(got, expected):
    if isinstance(got, float) and isinstance(expected, float):
        return math.isclose(got, expected, rel_tol=1e-9, abs_tol=1e-9)
    return got == expected
