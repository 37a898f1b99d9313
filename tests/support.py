"""Test helpers for evaluating queries and comparing results."""

import datetime
from contextlib import contextmanager
from itertools import takewhile

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from hirelake.plans.sql import with_dependencies
from hirelake.schemas import INPUT_TABLES


def run_reference_query(folder: str, query: str) -> pa.Table:
    """Run a DuckDB query that can reference the folder's tables and the library's SQL statements."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        return pa.table(connection.sql(with_dependencies(query)))


def evaluate_expression(
    spark, expression: str, values, input_type: str = "string"
) -> list:
    """Evaluate a SQL expression over the ``value`` column and return the results in input order."""
    input_df = spark.createDataFrame(
        [(value,) for value in values], f"value {input_type}"
    )
    return (
        input_df.selectExpr(f"{expression} AS result").toArrow()["result"].to_pylist()
    )


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return rows as tuples, sorted on non-float values first to tolerate floating-point error."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    records = table.select(columns or table.column_names).to_pylist()
    tuples = [tuple(map(_to_utc, record.values())) for record in records]
    return sorted(
        tuples, key=lambda row: repr(([v for v in row if type(v) is not float], row))
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual, expected = (
        r.toArrow() if isinstance(r, DataFrame) else r for r in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(rows(actual), rows(expected)):
        assert actual_row == tuple(
            pytest.approx(v, rel=1e-9, abs=1e-9) if type(v) is float else v
            for v in expected_row
        )


@contextmanager
def shuffled_rows(spark):
    """Yield a list, filled on exit with the shuffle write record count of each stage in the block."""
    context = spark.sparkContext._jsc.sc()

    def iter_stages():
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stage_list = context.statusStore().stageList([], False, False, no_quantiles, [])
        stages_newest_first = stage_list.iterator()
        while stages_newest_first.hasNext():
            yield stages_newest_first.next()

    previous_stage_id = next((stage.stageId() for stage in iter_stages()), -1)
    counts = []
    yield counts
    new_stages = takewhile(
        lambda stage: stage.stageId() > previous_stage_id, iter_stages()
    )
    counts += [stage.shuffleWriteRecords() for stage in new_stages]


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).split("[")[0].split("<")[0])
        for field in table.schema
    ]


def _to_utc(value):
    return (
        value.astimezone(datetime.UTC)
        if isinstance(value, datetime.datetime)
        else value
    )
