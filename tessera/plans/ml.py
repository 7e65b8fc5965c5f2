"""Model jobs: batch inference over embeddings, anomaly scores, online clusters, feature preprocessing.

Models here are small by construction (a centroid per label or cluster, a
vocabulary capped by a parameter), so they travel to the executors as a
single-row scalar subquery, never as a join that pairs every row with
every other.  Training statistics are aggregates computed by Spark.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage
from tessera.sources.tables import read_table


# ---------------------------------------------------------------- vector helpers
def squared_distance(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v)


def l2_normalise(v: Column) -> Column:
    norm = F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x * x))
    return F.transform(v, lambda x: F.when(norm > 0, x / norm).otherwise(F.lit(0.0)))


def centroids(vectors: DataFrame, key: str, vec: str) -> DataFrame:
    """Element-wise mean vector per ``key``: one partially aggregated ML summary per key."""
    v = vectors.where(F.col(vec).isNotNull()).select(
        key, array_to_vector(F.transform(vec, lambda x: x.cast("double"))).alias("__v")
    )
    g = v.groupBy(key).agg(Summarizer.mean(F.col("__v")).alias("__m"))
    return g.select(key, vector_to_array(F.col("__m")).alias("centroid"))


def nearest(vec: Column, model: Column) -> Column:
    """struct(distance, label) of the nearest centroid in ``model`` (array of struct(label, centroid)).

    Ties go to the smaller label because structs compare field by field.
    """
    cand = F.transform(
        model,
        lambda c: F.struct(squared_distance(vec, c["centroid"]).alias("d2"), c["label"].alias("label")),
    )
    best = F.array_min(cand)
    found = F.struct(F.sqrt(best["d2"]).alias("distance"), best["label"].alias("label"))
    return F.when(vec.isNotNull() & (F.size(vec) > 0), found)


def _model(cents: DataFrame, key: str) -> Column:
    """The centroid table as one scalar value for every row.

    Attach it with ``withColumn`` before using it inside a higher-order
    function: subqueries may not appear inside lambdas.
    """
    return cents.agg(
        F.collect_list(F.struct(F.col(key).alias("label"), F.col("centroid"))).alias("m")
    ).scalar()


# ---------------------------------------------------------------- label inference
def embedding_label_inference(embeddings: DataFrame, holdout_mod: int = 5) -> DataFrame:
    """Nearest-centroid labels for held-out vectors (vec_id % holdout_mod == 0)."""
    held = F.col("vec_id") % holdout_mod == 0
    train = embeddings.where(~held & F.col("embedding").isNotNull() & F.col("label").isNotNull())
    model = _model(centroids(train, "label", "embedding"), "label")
    test = embeddings.where(held).withColumn("__model", model)
    v = F.transform("embedding", lambda x: x.cast("double"))
    p = test.withColumn("__p", nearest(v, F.col("__model")))
    return p.select(
        "vec_id", "label", F.col("__p.label").alias("predicted_label"), F.col("__p.distance").alias("distance")
    )


def inference_accuracy(predictions: DataFrame) -> DataFrame:
    return predictions.agg(
        F.avg((F.col("predicted_label") == F.col("label")).cast("double")).alias("accuracy"),
        F.count("*").alias("rows"),
    )


def embedding_label_inference_job(spark: SparkSession, folder: str) -> DataFrame:
    return embedding_label_inference(read_table(spark, folder, "embeddings"))


EMBEDDING_LABEL_INFERENCE_SQL = """
WITH train AS (SELECT label, generate_subscripts(embedding, 1) AS pos, unnest(embedding)::DOUBLE AS x
               FROM embeddings WHERE vec_id % 5 <> 0 AND embedding IS NOT NULL AND label IS NOT NULL),
c AS (SELECT label, pos, avg(x) AS m FROM train GROUP BY ALL),
test AS (SELECT vec_id, label, generate_subscripts(embedding, 1) AS pos, unnest(embedding)::DOUBLE AS x
         FROM embeddings WHERE vec_id % 5 = 0),
d AS (SELECT t.vec_id, t.label, c.label AS cl, sum((t.x - c.m) * (t.x - c.m)) AS d2
      FROM test t JOIN c ON t.pos = c.pos GROUP BY ALL)
SELECT e.vec_id, e.label, b.predicted_label, b.distance
FROM embeddings e LEFT JOIN (
  SELECT vec_id, cl AS predicted_label, sqrt(d2) AS distance,
         row_number() OVER (PARTITION BY vec_id ORDER BY d2, cl) AS rn FROM d) b ON e.vec_id = b.vec_id AND b.rn = 1
WHERE e.vec_id % 5 = 0
"""


# ---------------------------------------------------------------- anomaly scores
def kmeans(vectors: DataFrame, vec: str, init: DataFrame, iterations: int = 5) -> DataFrame:
    """Lloyd iterations from initial centroids ``init`` (label, centroid); returns the final centroids."""
    cents = init
    for _ in range(iterations):
        model = _model(cents, "label")
        with_model = vectors.withColumn("__model", model)
        assigned = with_model.select(vec, nearest(F.col(vec), F.col("__model"))["label"].alias("label"))
        cents = cut_lineage(centroids(assigned, "label", vec))
    return cents


def embedding_anomaly_scores(embeddings: DataFrame, iterations: int = 5, z: float = 3.0) -> DataFrame:
    """Distance of each L2-normalised vector to its nearest trained cluster, flagged above mean + z*stddev.

    Clusters start at the normalised per-label centroids and are refined by
    k-means; the flag threshold is a full-pass statistic of the scores.
    """
    e = embeddings.where(F.col("embedding").isNotNull()).select(
        "vec_id", "label", l2_normalise(F.transform("embedding", lambda x: x.cast("double"))).alias("v")
    )
    init = centroids(e.where(F.col("label").isNotNull()), "label", "v")
    cents = kmeans(e, "v", init, iterations)
    model = _model(cents, "label")
    scored = e.withColumn("__model", model).withColumn("__n", nearest(F.col("v"), F.col("__model"))).select(
        "vec_id", F.col("__n.label").alias("cluster"), F.col("__n.distance").alias("score")
    )
    stats = scored.agg(F.avg("score").alias("mu"), F.stddev_pop("score").alias("sd"))
    threshold = stats.select(F.col("mu") + F.lit(z) * F.coalesce(F.col("sd"), F.lit(0.0))).scalar()
    return scored.withColumn("is_anomaly", F.col("score") > threshold)


def embedding_anomaly_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    return embedding_anomaly_scores(read_table(spark, folder, "embeddings"))


# ---------------------------------------------------------------- online clusters
def embedding_online_clusters(embeddings: DataFrame, batches: int = 10) -> DataFrame:
    """Mini-batch k-means in vec_id order: each batch is assigned to the current centres, then the
    centres move to the running mean of everything assigned so far.

    Each batch is one Spark job over its slice of the table; only the
    centres (k vectors) carry from one batch to the next.
    """
    e = embeddings.where(F.col("embedding").isNotNull()).select(
        "vec_id", "label", F.transform("embedding", lambda x: x.cast("double")).alias("v")
    )
    bounds = e.agg(F.min("vec_id").alias("lo"), F.max("vec_id").alias("hi")).collect()[0]
    if bounds.lo is None:
        return e.select("vec_id", F.lit(None).cast("int").alias("cluster"), F.lit(0).alias("batch"))
    span = (bounds.hi - bounds.lo) // batches + 1
    e = e.withColumn("batch", ((F.col("vec_id") - F.lit(bounds.lo)) / F.lit(span)).cast("int"))
    first = e.where(F.col("batch") == 0)
    sums = centroids(first.where(F.col("label").isNotNull()), "label", "v")
    sums = sums.withColumn("count", F.lit(0).cast("long"))  # starting points; the first batch is yet to be counted
    outputs = []
    for b in range(batches):
        model = _model(sums.select("label", "centroid"), "label")
        part = e.where(F.col("batch") == b).withColumn("__model", model)
        part = part.withColumn("cluster", nearest(F.col("v"), F.col("__model"))["label"]).drop("__model")
        outputs.append(part.select("vec_id", "cluster", "batch"))
        batch_c = centroids(part.select("cluster", "v"), "cluster", "v").join(
            part.groupBy("cluster").count().withColumnRenamed("count", "n"), "cluster"
        ).withColumnRenamed("cluster", "label")
        merged = sums.join(batch_c.select("label", F.col("centroid").alias("bc"), "n"), "label", "full")
        total = F.coalesce(F.col("count"), F.lit(0)) + F.coalesce(F.col("n"), F.lit(0))
        new_c = F.when(F.col("centroid").isNull(), F.col("bc")).when(F.col("bc").isNull(), F.col("centroid")).otherwise(
            F.zip_with("centroid", "bc", lambda a, c: (a * F.col("count") + c * F.col("n")) / total)
        )
        sums = cut_lineage(merged.select("label", new_c.alias("centroid"), total.alias("count")))
    out = outputs[0]
    for o in outputs[1:]:
        out = out.unionByName(o)
    return out


def embedding_online_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    return embedding_online_clusters(read_table(spark, folder, "embeddings"))


# ---------------------------------------------------------------- feature preprocessing
@dataclass(frozen=True)
class AuctionFeatureModel:
    """Full-pass statistics: per-category mean/stddev of x, global min/max of x, and the vocabulary."""

    category_stats: DataFrame  # category, mu, sigma
    range_stats: DataFrame  # lo, hi (one row)
    vocabulary: DataFrame  # word, idx
    buckets: int

    def save(self, path: str) -> None:
        self.category_stats.write.mode("errorifexists").parquet(f"{path}/category_stats")
        self.range_stats.write.mode("errorifexists").parquet(f"{path}/range_stats")
        self.vocabulary.write.mode("errorifexists").parquet(f"{path}/vocabulary")

    @staticmethod
    def load(spark: SparkSession, path: str, buckets: int) -> AuctionFeatureModel:
        return AuctionFeatureModel(
            spark.read.parquet(f"{path}/category_stats"), spark.read.parquet(f"{path}/range_stats"),
            spark.read.parquet(f"{path}/vocabulary"), buckets,
        )


def _x() -> Column:
    return F.log1p(F.col("initialBid").cast("double"))


def _item_words() -> Column:
    return F.filter(F.split(F.lower(F.col("itemName")), " "), lambda w: w != "")


def fit_auction_features(auctions: DataFrame, buckets: int = 10, vocab_size: int = 1000) -> AuctionFeatureModel:
    a = auctions.withColumn("__x", _x())
    cat = a.groupBy("category").agg(F.avg("__x").alias("mu"), F.stddev_pop("__x").alias("sigma"))
    rng = a.agg(F.min("__x").alias("lo"), F.max("__x").alias("hi"))
    counts = a.select(F.explode(_item_words()).alias("word")).groupBy("word").count()
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(vocab_size)
    # At most vocab_size rows reach this unpartitioned window.
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc())) - 1
    vocab = top.select("word", rank.cast("int").alias("idx"))
    return AuctionFeatureModel(cat, rng, vocab, buckets)


def transform_auction_features(auctions: DataFrame, model: AuctionFeatureModel) -> DataFrame:
    """Apply stored statistics: the same model gives the same features on new data."""
    a = auctions.withColumn("__x", _x()).join(model.category_stats, "category", "left")
    lo = model.range_stats.select("lo").scalar()
    hi = model.range_stats.select("hi").scalar()
    vocab = model.vocabulary.agg(F.map_from_entries(F.collect_list(F.struct("word", "idx")))).scalar()
    z = F.when(F.col("sigma") > 0, (F.col("__x") - F.col("mu")) / F.col("sigma")).otherwise(F.lit(0.0))
    raw = F.floor(F.lit(model.buckets) * (F.col("__x") - lo) / (hi - lo))
    bucket = F.when(hi == lo, F.lit(0)).otherwise(F.least(raw, F.lit(model.buckets - 1))).cast("int")
    a = a.withColumn("__vocab", vocab)
    ids = F.transform(_item_words(), lambda w: F.coalesce(F.col("__vocab")[w], F.lit(-1)))
    return a.select("id", z.alias("z_initial_bid"), bucket.alias("bucket"), ids.alias("word_ids"))


def auction_feature_preprocessing(auctions: DataFrame, buckets: int = 10, vocab_size: int = 1000) -> DataFrame:
    return transform_auction_features(auctions, fit_auction_features(auctions, buckets, vocab_size))


def auction_feature_preprocessing_job(spark: SparkSession, folder: str) -> DataFrame:
    return auction_feature_preprocessing(read_table(spark, folder, "auctions"))


AUCTION_FEATURE_PREPROCESSING_SQL = """
WITH a AS (SELECT *, ln(1 + initialBid) AS x FROM auctions),
c AS (SELECT category, avg(x) AS mu, stddev_pop(x) AS sigma FROM a GROUP BY category),
r AS (SELECT min(x) AS lo, max(x) AS hi FROM a),
w AS (SELECT unnest(list_filter(string_split(lower(itemName), ' '), lambda s: s <> '')) AS word FROM auctions),
v AS (SELECT word, (row_number() OVER (ORDER BY count(*) DESC, word) - 1)::INTEGER AS idx FROM w GROUP BY word
      ORDER BY count(*) DESC, word LIMIT 1000),
m AS (SELECT map(list(word), list(idx)) AS vm FROM v)
SELECT a.id,
       CASE WHEN c.sigma > 0 THEN (a.x - c.mu) / c.sigma ELSE 0.0 END AS z_initial_bid,
       (CASE WHEN r.hi = r.lo THEN 0 ELSE least(floor(10 * (a.x - r.lo) / (r.hi - r.lo)), 9) END)::INTEGER AS bucket,
       list_transform(list_filter(string_split(lower(a.itemName), ' '), lambda s: s <> ''),
                      lambda s: coalesce(m.vm[s], -1)) AS word_ids
FROM a JOIN c USING (category), r, m
"""
