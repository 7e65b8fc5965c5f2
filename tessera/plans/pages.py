"""Readable text from raw web pages."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.html import read_page

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, location, title, lang, content, complete, error) for each page.

    ``error`` says what is wrong with a page that is missing or was cut off, and is
    null for the others.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read = [read_page(html) for html in batch.column(2).to_pylist()]
            texts = [pa.array([p[k] for p in read], pa.string()) for k in range(3)]
            yield pa.record_batch([batch.column(0), batch.column(1), *texts, pa.array([p.complete for p in read], pa.bool_()), batch.column(2).is_null()],
                                  ["page_id", "location", "title", "lang", "content", "complete", "missing"])

    found = pages.select("page_id", F.col("url").alias("location"), "html").mapInArrow(
        extract, "page_id long, location string, title string, lang string, content string, complete boolean, missing boolean"
    )
    error = F.when(F.col("missing"), "the page is missing").when(~F.col("complete"), "the page ends before its closing html tag")
    return found.withColumn("error", error).drop("missing")


def page_text_extraction_job(spark: SparkSession, folder: str) -> DataFrame:
    return extract_pages(spark.read.parquet(f"{folder}/pages.parquet"))
