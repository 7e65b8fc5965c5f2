"""Document jobs: reversible e-mail masking and a two-model quality cascade.

Masking finds addresses with one pattern, numbers each distinct address
(case-insensitive) with a bucketed running count, and rebuilds each text by
interleaving the pieces between matches with their tokens.  The token table
is a separate output so re-identification is a join, not a guess.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import EMAIL
from tessera.operators.scan import Prefix, running
from tessera.sources.tables import read_table

TOKEN = r"\[EMAIL_[0-9]+\]"
NUMBER = r"\[EMAIL_([0-9]{1,18})\]"  # longer numbers are never given out


def _interleave(pieces: Column, tokens: Column) -> Column:
    """pieces[0] + tokens[0] + pieces[1] + ... (pieces has one more element than tokens)."""
    tail = F.zip_with(tokens, F.slice(pieces, 2, F.size(pieces)), lambda t, p: F.concat(t, p))
    return F.concat(F.element_at(pieces, 1), F.array_join(tail, ""))


def email_token_table(documents: DataFrame, buckets: int = 256) -> DataFrame:
    """(email_key, token, original): one '[EMAIL_n]' per distinct lower-cased address.

    n is the address's position in (hash bucket, address) order, a running
    count spread over ``buckets`` tasks, so it is unique and repeatable.  It goes
    on from the greatest number that a text holds in such a token already, so
    literal tokens are never taken for addresses.
    """
    literal = documents.where(F.contains("text", F.lit("[EMAIL_"))).select(F.explode(F.regexp_extract_all("text", F.lit(NUMBER), 1)).alias("n"))
    taken = F.coalesce(literal.agg(F.max(F.col("n").cast("long"))).scalar(), F.lit(0))
    found = documents.select(F.explode(F.regexp_extract_all("text", F.lit(EMAIL), 0)).alias("original"))
    keys = found.groupBy(F.lower("original").alias("email_key")).agg(F.min("original").alias("original"))
    b = F.pmod(F.xxhash64("email_key"), F.lit(buckets))
    keys = keys.withColumn("__b", b)
    n = running(keys, [], [F.col("__b"), F.col("email_key")], F.col("__b"), [Prefix("__n", "sum", F.lit(1))])
    return n.select("email_key", F.concat(F.lit("[EMAIL_"), (taken + F.col("__n")).cast("string"), F.lit("]")).alias("token"), "original")


def mask_emails(documents: DataFrame, tokens: DataFrame) -> DataFrame:
    """(doc_id, masked_text, emails_found) with every address replaced by its token."""
    d = documents.select(
        "doc_id", "text",
        F.coalesce(F.regexp_extract_all("text", F.lit(EMAIL), 0), F.array().cast("array<string>")).alias("__m"),
    )
    hits = d.select("doc_id", F.posexplode("__m").alias("__pos", "__email"))
    tok = hits.join(tokens.select("email_key", "token"), F.lower(hits.__email) == F.col("email_key"))
    per_doc = tok.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("__pos", "token"))).alias("__t"))
    j = d.join(per_doc, "doc_id", "left")
    toks = F.transform(F.coalesce(F.col("__t"), F.array()), lambda s: s["token"])
    pieces = F.split("text", EMAIL, -1)
    masked = F.when(F.size("__m") == 0, F.col("text")).otherwise(_interleave(pieces, toks))
    return j.select("doc_id", masked.alias("masked_text"), F.size("__m").cast("int").alias("emails_found"))


def reidentify(masked: DataFrame, tokens: DataFrame) -> DataFrame:
    """Restore originals from tokens: (doc_id, text); tokens that the table lacks stay as they are."""
    d = masked.select(
        "doc_id", "masked_text",
        F.coalesce(F.regexp_extract_all("masked_text", F.lit(TOKEN), 0), F.array().cast("array<string>")).alias("__m"),
    )
    hits = d.select("doc_id", F.posexplode("__m").alias("__pos", "token"))
    back = hits.join(tokens.select("token", "original"), "token", "left").withColumn("original", F.coalesce("original", "token"))
    per_doc = back.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("__pos", "original"))).alias("__o"))
    j = d.join(per_doc, "doc_id", "left")
    origs = F.transform(F.coalesce(F.col("__o"), F.array()), lambda s: s["original"])
    text = F.when(F.size("__m") == 0, F.col("masked_text")).otherwise(
        _interleave(F.split("masked_text", TOKEN, -1), origs)
    )
    return j.select("doc_id", text.alias("text"))


def document_pii_masking(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    tokens = email_token_table(documents)
    return mask_emails(documents, tokens), tokens


def document_pii_masking_job(spark: SparkSession, folder: str) -> DataFrame:
    return document_pii_masking(read_table(spark, folder, "documents"))[0]


# ---------------------------------------------------------------- quality cascade
def cheap_quality_score(text: Column) -> Column:
    """A rule-of-thumb quality probability from surface features of the text.

    Long, mostly-alphabetic prose with few repeated lines scores high;
    short, symbol-heavy or repetitive text scores low.
    """
    n = F.greatest(F.length(text), F.lit(1))
    letters = F.length(F.regexp_replace(text, r"[^\p{L}\s]", "")) / n
    lines = F.split(text, "\n")
    distinct_share = F.size(F.array_distinct(lines)) / F.greatest(F.size(lines), F.lit(1))
    words = F.size(F.split(F.trim(text), r"\s+"))
    length_term = F.least(F.log10(F.greatest(words, F.lit(1))) / F.lit(3.0), F.lit(1.0))
    raw = F.lit(-4.0) + F.lit(4.0) * letters + F.lit(2.0) * distinct_share + F.lit(2.0) * length_term
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-raw))


def document_quality_cascade(
    documents: DataFrame, labels: DataFrame, low: float = 0.35, high: float = 0.65
) -> DataFrame:
    """Cheap score for every document; uncertain ones (low <= p <= high) also go to a
    logistic-regression model trained on labelled documents; both shown side by side.

    Two models each learn from one half of the texts and score the other, so no
    document is judged by a model that knows its label.  Equal texts share a half.
    """
    d = documents.where(F.col("text").isNotNull()).select("doc_id", "text").withColumn(
        "cheap_score", cheap_quality_score(F.col("text"))
    )
    train = d.join(labels.select("doc_id", F.col("quality").cast("double").alias("label")), "doc_id").where(
        F.col("label").isNotNull()
    )
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"\W+"),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 16),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=20, regParam=0.01),
    ])
    uncertain = d.where((F.col("cheap_score") >= low) & (F.col("cheap_score") <= high))
    half = F.pmod(F.xxhash64("text"), F.lit(2))
    scored = [pipeline.fit(train.where(half != k)).transform(uncertain.where(half == k)) for k in (0, 1)]
    second = scored[0].union(scored[1]).select(
        "doc_id", F.element_at(vector_to_array(F.col("probability")), 2).alias("second_score")
    )
    out = d.join(second, "doc_id", "left").join(labels.select("doc_id", "quality"), "doc_id", "left")
    final = F.coalesce(F.col("second_score"), F.col("cheap_score"))
    return out.select(
        "doc_id", "cheap_score", (F.col("cheap_score") > 0.5).cast("int").alias("cheap_label"),
        "second_score", F.col("second_score").isNotNull().alias("routed"),
        (final > 0.5).cast("int").alias("final_label"), F.col("quality").alias("true_label"),
    )


def document_quality_cascade_job(spark: SparkSession, folder: str) -> DataFrame:
    return document_quality_cascade(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
