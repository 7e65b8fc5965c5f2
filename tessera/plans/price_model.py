"""Predicted winning prices: a model that is trained once, stored, and loaded to score auctions in batches."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.common import BID_KEY, winners
from tessera.session import scratch_path, stored
from tessera.sources.tables import read_table

CUTOFF = dt.datetime(2026, 3, 12, tzinfo=dt.timezone.utc)
# The features are part of the stored model: nothing but an auction's own listing.
LISTING = """
SELECT *, CAST(category AS STRING) AS kind, ln(1 + greatest(initialBid, 0)) AS opening, ln(1 + greatest(reserve, 0)) AS least,
       ln(1 + greatest(unix_seconds(expires) - unix_seconds(dateTime), 0)) AS duration,
       coalesce(ln(1 + length(description)), 0D) AS detail, CAST(reserve > initialBid AS DOUBLE) AS held_back
FROM __THIS__
"""
NUMBERS = ["opening", "least", "duration", "detail", "held_back"]


def _with_prices(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    won = winners(auctions, bids).select(F.col("auction").alias("id"), F.col("price").alias("winning_price"))
    return auctions.join(won, "id", "left")


def train_price_model(auctions: DataFrame, bids: DataFrame, path: str, cutoff: dt.datetime = CUTOFF) -> None:
    """Learn ln(winning price) from the auctions that were won and expired before ``cutoff``, and store the model at ``path``.

    Raises ValueError if there is no such auction.
    """
    past = auctions.where(F.col("expires") < F.lit(cutoff))
    known = _with_prices(past, bids).where("winning_price > 0").withColumn("log_price", F.ln("winning_price"))
    if known.isEmpty():
        raise ValueError("no auction was won before the cutoff")
    steps = [
        SQLTransformer(statement=LISTING), StringIndexer(inputCol="kind", outputCol="kind_index", handleInvalid="keep"),
        OneHotEncoder(inputCol="kind_index", outputCol="kinds", handleInvalid="keep"), VectorAssembler(inputCols=[*NUMBERS, "kinds"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="log_price", predictionCol="predicted_log", regParam=0.01),
    ]
    Pipeline(stages=steps).fit(known).write().save(path)


def predict_prices(auctions: DataFrame, path: str) -> DataFrame:
    """``auctions`` with ``predicted_price``, from the model stored at ``path``; works on any batch or stream of listings."""
    scored = PipelineModel.load(path).transform(auctions)
    return scored.select(*auctions.columns, F.exp(F.greatest(F.least("predicted_log", F.lit(40.0)), F.lit(-40.0))).alias("predicted_price"))


def held_out_error(predictions: DataFrame) -> DataFrame:
    """Mean distance between the logarithms of predicted and true price on held-out auctions, beside that of the training mean."""
    priced = predictions.where("winning_price > 0").select("held_out", F.ln("winning_price").alias("truth"), F.ln("predicted_price").alias("guess"))
    mean = priced.where("NOT held_out").agg(F.avg("truth")).scalar()
    return priced.where("held_out").withColumn("mean", mean).agg(
        F.count("*").alias("auctions"), F.avg(F.abs(F.col("guess") - F.col("truth"))).alias("error"), F.avg(F.abs(F.col("mean") - F.col("truth"))).alias("mean_error")
    )


def price_auctions(auctions: DataFrame, bids: DataFrame, model: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """(auction, held_out, winning_price, predicted_price) for every auction; winning prices are joined after the prediction."""
    scored = _with_prices(predict_prices(auctions, model), bids)
    return scored.select(F.col("id").alias("auction"), (F.col("expires") >= F.lit(cutoff)).alias("held_out"), "winning_price", "predicted_price")


def auction_price_prediction_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train and store the model, predict with the stored one, and keep a report of the held-out error beside it.

    All bids are searched for winners once.  Each winner wins among the winners
    too, so these stand for the bids in all that follows.
    """
    auctions, place = read_table(spark, folder, "auctions"), scratch_path(spark, "price-model")
    won = stored(winners(auctions, read_table(spark, folder, "bids")).select(*BID_KEY), "winning-bids")
    train_price_model(auctions, won, f"{place}/model")
    predictions = price_auctions(auctions, won, f"{place}/model")
    held_out_error(predictions).write.json(f"{place}/report")
    return predictions
