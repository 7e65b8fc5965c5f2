"""SQL over named inputs, with named parameters and functions of one's own, in Spark's SQL dialect."""

from __future__ import annotations

from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession


class SqlFunction(NamedTuple):
    """A function that SQL can call, defined by an expression.

    It is inlined into the query, so it runs in the JVM and is optimised with it.
    """

    name: str
    parameters: str  # names and types, such as 'card STRING'
    returns: str
    body: str

    def register(self, spark: SparkSession) -> None:
        """Make the function known to the session until it ends, in place of an earlier one of that name."""
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {self.name}({self.parameters}) RETURNS {self.returns} RETURN {self.body}")


def sql_transform(
    spark: SparkSession, query: str, tables: dict[str, DataFrame], args: dict[str, Any] | None = None, functions: tuple[SqlFunction, ...] = ()
) -> DataFrame:
    """Run ``query`` with each input visible as a temporary view under its name.

    Parameters are bound by name (``:name`` in the query), never spliced
    into the text.  ``functions`` are registered first; those registered in
    Python with ``spark.udf.register`` can be called too.  Works on streaming inputs.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    for function in functions:
        function.register(spark)
    return spark.sql(query, args=args or {})
