"""Helpers for composing Spark SQL text."""

import json
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame


def sql(statement: str, **dfs: DataFrame) -> DataFrame:
    """Run a SQL statement, binding each ``$name`` to the DataFrame passed as ``name``."""
    template = statement.replace("{", "{{").replace("}", "}}")
    template = re.sub(rf"\$({'|'.join(dfs)})\b", r"{\1}", template)
    return next(iter(dfs.values())).sparkSession.sql(template, **dfs)


def literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal, escaping quotes and preventing ``$`` substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def literals(values: Iterable[str]) -> str:
    """Format strings as comma-separated literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(literal, values))


def constant(value: list | dict, schema: str) -> str:
    """Embed a nested value as a JSON constant, which parses far faster than per-item literals."""
    return f"from_json({literal(json.dumps(value))}, {literal(schema)})"


def listed(*expressions: str) -> str:
    """Join expressions with commas for SELECT, GROUP BY and ORDER BY clauses."""
    return ", ".join(expressions)


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once per row and bind it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def pushdown_barrier(expression: str) -> str:
    """Mark an expression nondeterministic so Catalyst does not inline it in pushed-down filters."""
    return f"IF(spark_partition_id() >= 0, {expression}, NULL)"
