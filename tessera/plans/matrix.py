"""Sparse matrix power: y = A^m v by repeated matrix-vector products.

A is a table of non-zero cells (row_id, col_id, value); v a table of
(row_id, value).  One step joins the cells to the vector on col_id and sums
products per row_id.  Columns shared by many rows make some join keys hot;
adaptive skew-join handling splits them.  Each step's vector is written as
a reliable checkpoint in the shared folder, so the lineage stays one step
long and a lost executor recomputes one step, not all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import cut_lineage
from tessera.sources.tables import read_table


def matrix_vector_step(cells: DataFrame, x: DataFrame, index: DataFrame) -> DataFrame:
    """(A x) over the index set; ids without a non-zero product get 0."""
    prod = cells.join(x.select(F.col("row_id").alias("col_id"), F.col("value").alias("__x")), "col_id")
    y = prod.groupBy("row_id").agg(F.sum(F.col("value") * F.col("__x")).alias("value"))
    return index.join(y, "row_id", "left").select("row_id", F.coalesce("value", F.lit(0.0)).alias("value"))


def matrix_power(cells: DataFrame, vector: DataFrame, m: int = 4) -> DataFrame:
    if m < 0:
        raise ValueError("the exponent must be a non-negative integer")
    a = cut_lineage(cells.dropDuplicates(["row_id", "col_id"]).select("row_id", "col_id", "value"))  # every step reads it
    index = vector.select("row_id").distinct()
    x = vector.select("row_id", F.col("value").cast("double").alias("value"))
    for _ in range(m):
        x = cut_lineage(matrix_vector_step(a, x, index))
    return x


def matrix_power_job(spark: SparkSession, folder: str) -> DataFrame:
    return matrix_power(read_table(spark, folder, "matrix_cells"), read_table(spark, folder, "vector_cells"))


MATRIX_POWER_SQL = """
WITH a AS (SELECT DISTINCT ON (row_id, col_id) row_id, col_id, value FROM matrix_cells),
x0 AS (SELECT row_id, value FROM vector_cells),
x1 AS (SELECT v.row_id, coalesce(s.value, 0.0) AS value FROM vector_cells v LEFT JOIN
       (SELECT a.row_id, sum(a.value * x.value) AS value FROM a JOIN x0 x ON a.col_id = x.row_id GROUP BY a.row_id) s USING (row_id)),
x2 AS (SELECT v.row_id, coalesce(s.value, 0.0) AS value FROM vector_cells v LEFT JOIN
       (SELECT a.row_id, sum(a.value * x.value) AS value FROM a JOIN x1 x ON a.col_id = x.row_id GROUP BY a.row_id) s USING (row_id)),
x3 AS (SELECT v.row_id, coalesce(s.value, 0.0) AS value FROM vector_cells v LEFT JOIN
       (SELECT a.row_id, sum(a.value * x.value) AS value FROM a JOIN x2 x ON a.col_id = x.row_id GROUP BY a.row_id) s USING (row_id)),
x4 AS (SELECT v.row_id, coalesce(s.value, 0.0) AS value FROM vector_cells v LEFT JOIN
       (SELECT a.row_id, sum(a.value * x.value) AS value FROM a JOIN x3 x ON a.col_id = x.row_id GROUP BY a.row_id) s USING (row_id))
SELECT row_id, value FROM x4
"""
