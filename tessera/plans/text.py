"""Text jobs over documents and edit comments: word counts, TF-IDF, autocomplete.

Tokenising is ``regexp_extract_all`` plus ``explode`` (JVM-side); counting
is a partially aggregated ``groupBy``; per-prefix top-k is a
``row_number() <= k`` filter that Spark limits per partition before the
shuffle, so a one-letter prefix shared by a large share of the vocabulary
never ships more than k rows per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import ASCII_WORD, UNICODE_WORD, prefixes, words
from tessera.functions.time import MINUTE, fixed_window_start
from tessera.plans.common import window_start_sql
from tessera.sources.tables import read_table


# ---------------------------------------------------------------- word count
def word_count(documents: DataFrame) -> DataFrame:
    w = documents.select(F.explode(words("text", UNICODE_WORD)).alias("word"))
    return w.groupBy("word").agg(F.count("*").alias("count"))


def write_word_counts(counts: DataFrame, path: str) -> None:
    """Text files of 'word: count' lines."""
    counts.select(F.concat_ws(": ", "word", F.col("count").cast("string")).alias("value")).write.mode(
        "errorifexists"
    ).text(path)


def word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return word_count(read_table(spark, folder, "documents"))


WORD_COUNT_SQL = r"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(text, '[\p{L}\p{N}_'']+')) AS word FROM documents)
GROUP BY word
"""


# ---------------------------------------------------------------- tf-idf
def tfidf(documents: DataFrame) -> DataFrame:
    """tf * ln(N / df) for every (word, document); words are ASCII letter runs, lower-cased."""
    n_docs = documents.select("doc_id").distinct().agg(F.count("*")).scalar()
    # Words are found first and lower-cased after, so lower-casing can never
    # turn a non-ASCII letter into part of a word.
    w = documents.select("doc_id", F.transform(words("text", ASCII_WORD), lambda x: F.lower(x)).alias("__w"))
    toks = w.select("doc_id", F.size("__w").alias("doc_len"), F.explode("__w").alias("word"))
    per_doc = toks.groupBy("doc_id", "doc_len", "word").agg(F.count("*").alias("c"))
    df_ = per_doc.groupBy("word").agg(F.sum((F.col("c") > 0).cast("long")).alias("df"))  # reads c, so both uses share one shuffle
    j = per_doc.join(df_, "word")
    return j.select(
        "word", "doc_id",
        ((F.col("c") / F.col("doc_len")) * F.log(n_docs / F.col("df"))).alias("tfidf"),
    )


def tfidf_job(spark: SparkSession, folder: str) -> DataFrame:
    return tfidf(read_table(spark, folder, "documents"))


TFIDF_SQL = r"""
WITH t AS (SELECT doc_id, unnest(list_transform(regexp_extract_all(text, '[A-Za-z'']+'), lambda w: lower(w))) AS word
           FROM documents),
c AS (SELECT doc_id, word, count(*) AS c FROM t GROUP BY ALL),
l AS (SELECT *, sum(c) OVER (PARTITION BY doc_id) AS n, count(*) OVER (PARTITION BY word) AS df FROM c)
SELECT word, doc_id, (c / n) * ln((SELECT count(DISTINCT doc_id) FROM documents) / df) AS tfidf FROM l
"""


# ---------------------------------------------------------------- autocomplete
def autocomplete_top_per_prefix(documents: DataFrame, k: int = 5) -> DataFrame:
    counts = documents.select(F.explode(words("text", ASCII_WORD)).alias("word")).groupBy("word").agg(
        F.count("*").alias("count")
    )
    p = counts.select(F.explode(prefixes("word")).alias("prefix"), "word", "count")
    w = Window.partitionBy("prefix").orderBy(F.col("count").desc(), F.col("word").desc())
    r = p.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return r.select("prefix", "rank", "word", "count")


def autocomplete_top_per_prefix_job(spark: SparkSession, folder: str) -> DataFrame:
    return autocomplete_top_per_prefix(read_table(spark, folder, "documents"))


AUTOCOMPLETE_TOP_PER_PREFIX_SQL = r"""
WITH c AS (SELECT word, count(*) AS count
           FROM (SELECT unnest(regexp_extract_all(text, '[A-Za-z'']+')) AS word FROM documents) GROUP BY word),
p AS (SELECT substr(word, 1, i) AS prefix, word, count FROM c, range(1, length(word) + 1) t(i))
SELECT prefix, rank::INTEGER AS rank, word, count FROM (
  SELECT *, row_number() OVER (PARTITION BY prefix ORDER BY count DESC, word::BLOB DESC) AS rank FROM p)
WHERE rank <= 5
"""


# ---------------------------------------------------------------- windowed comment words
def windowed_comment_word_count(edits: DataFrame, window_us: int = 10 * MINUTE) -> DataFrame:
    w = edits.select(
        fixed_window_start("rev_time", window_us).alias("window_start"),
        F.explode(words("comment", ASCII_WORD)).alias("word"),
    )
    return w.groupBy("window_start", "word").agg(F.count("*").alias("count"))


def write_one_file_per_window(counts: DataFrame, path: str) -> None:
    """One output file per window: rows of a window go to one task, one folder per window."""
    counts.repartition("window_start").write.mode("errorifexists").partitionBy("window_start").json(path)


def windowed_comment_word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return windowed_comment_word_count(read_table(spark, folder, "wiki_edits"))


WINDOWED_COMMENT_WORD_COUNT_SQL = rf"""
SELECT window_start, word, count(*) AS count FROM (
  SELECT {window_start_sql('rev_time', 10 * MINUTE)} AS window_start,
         unnest(regexp_extract_all(comment, '[A-Za-z'']+')) AS word
  FROM wiki_edits WHERE comment IS NOT NULL)
GROUP BY ALL
"""
