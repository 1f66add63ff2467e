"""Build small tables, run SQL on the sample tables, and compare rows."""

import math
from contextlib import contextmanager

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termloom.sources.tables import SCHEMAS, table_path


def make_arrow_table(schema, rows):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts, filling missing columns with null."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def write_table(path, name, rows):
    """Write rows as one Parquet file with the schema of the table ``name``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(SCHEMAS[name], rows), path)
    return str(path)


def write_files(directory, contents):
    """Write a mapping of file names to text or bytes into ``directory``, verbatim."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in contents.items():
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


def read_records(data_dir, name):
    """Read a table as a list of dicts."""
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def run_sql(data_dir, statement):
    """Run a DuckDB statement on the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


@contextmanager
def settings(spark, options):
    original_conf = {name: spark.conf.get(name, None) for name in options}
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def executed_plan_nodes(df):
    """Execute a DataFrame and return the nodes of its final physical plan."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    nodes = []
    while stack:
        nodes.append(node := stack.pop())
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += map(node.children().apply, range(node.children().size()))
    return nodes


def shuffle_row_counts(df):
    """Execute a DataFrame and return the number of rows written by each shuffle."""
    exchanges = [
        node for node in executed_plan_nodes(df) if node.nodeName() == "Exchange"
    ]
    return [node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges]


def assert_rows_equal(actual, expected):
    """Assert that the rows are equal, ignoring order and with a float tolerance of 1e-9."""
    left, right = (
        sorted(map(_to_nested_tuples, _collect_rows(data)), key=_row_sort_key)
        for data in (actual, expected)
    )
    mismatches = [(a, b) for a, b in zip(left, right) if not _is_close(a, b)]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[0]}"
    assert len(left) == len(right)


def _collect_rows(data):
    return data.collect() if isinstance(data, DataFrame) else data


def _to_nested_tuples(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_nested_tuples, value))
        if isinstance(value, list | tuple)
        else value
    )


def _row_sort_key(row):
    """Sort by non-float values first, so that floating-point error cannot misalign rows."""
    values = _flatten(row)
    exact_values = [repr(value) for value in values if not isinstance(value, float)]
    return exact_values, [
        round(value, 7) for value in values if isinstance(value, float)
    ]


def _flatten(value):
    if isinstance(value, tuple):
        return [leaf for item in value for leaf in _flatten(item)]
    return [value]


def _is_close(a, b):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
