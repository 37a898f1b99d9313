"""Column-level transformations, written as Spark SQL expressions.

Each function takes SQL expressions (usually column names) and returns SQL text for ``selectExpr``,
``F.expr`` or a SQL statement. SQL text is sent to the JVM in one call regardless of nesting depth.
"""
