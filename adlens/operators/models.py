"""Bid-win and click models as Spark ML pipelines.

Training and scoring run distributed: string features and
keyword lists are hashed into fixed-width vectors, and a
logistic regression is fitted with Spark ML's distributed optimiser. Rows
whose session id ends in 'e' or 'f' are held out from training (with all of
their repeats, which share the session id) and scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOLDOUT_SUFFIXES = ("e", "f")
CATEGORY_FEATURES = 1 << 16


def is_held_out() -> Column:
    """Held-out rows: session ids ending in 'e' or 'f'."""
    last = F.substring(F.col("sessionid"), -1, 1)
    return F.coalesce(last.isin(*HOLDOUT_SUFFIXES), F.lit(False))


def category(value: Column) -> Column:
    """A categorical feature value; prefixed so the empty string stays a named category."""
    return F.concat(F.lit("v:"), F.coalesce(value.cast("string"), F.lit("")))


def _fit_and_score(rows: DataFrame, categorical: list[str], numeric: list[str], extra_vectors: list,
                   extra_stages: list, out_col: str, reg: float = 0.01) -> DataFrame:
    # Hashing needs no list of the values, which for app ids grows with the log.
    hasher = FeatureHasher(inputCols=categorical, outputCol="_categories", numFeatures=CATEGORY_FEATURES)
    stages = [hasher, *extra_stages]
    assembler = VectorAssembler(inputCols=["_categories"] + numeric + extra_vectors,
                                outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0,
                            maxIter=100, standardization=True)
    pipeline = Pipeline(stages=stages + [assembler, lr])
    model = pipeline.fit(rows.where(~is_held_out()))
    scored = model.transform(rows.where(is_held_out()))
    return scored.withColumn(out_col, vector_to_array("probability")[1])


def win_rate_features(log: DataFrame) -> DataFrame:
    """Bids with their win label and model inputs."""
    bids = log.where(F.col("isbid") == 1)
    bid, floor = F.coalesce("bidprice", F.lit(0.0)), F.coalesce("bidfloor", F.lit(0.0))
    return bids.select(
        "sessionid", F.col("iswin").cast("double").alias("label"),
        F.log1p(F.greatest(bid, F.lit(0.0))).alias("log_bid"),
        F.log1p(F.greatest(floor, F.lit(0.0))).alias("log_floor"),
        ((bid - floor) / (F.abs(floor) + F.lit(1.0))).alias("margin"),
        (bid >= floor).cast("double").alias("above_floor"),
        category(F.col("adspacetype")).alias("slot"),
        category(F.col("adplatformproviderid")).alias("channel"),
        category(F.col("appid")).alias("app"),
        category(F.col("provincename")).alias("province"),
        category(F.upper("networkmannername")).alias("network"),
        category(F.col("client")).alias("os"),
    )


def win_rate_model(log: DataFrame) -> DataFrame:
    """Win probability for each held-out bid: ``(sessionid, p_win)``."""
    rows = win_rate_features(log)
    scored = _fit_and_score(rows, ["slot", "channel", "app", "province", "network", "os"],
                            ["log_bid", "log_floor", "margin", "above_floor"], [], [], "p_win")
    return scored.select("sessionid", "p_win")


def click_features(log: DataFrame) -> DataFrame:
    """Effective impressions and clicks with the click label and model inputs."""
    shown = log.where(F.col("requestmode").isin(2, 3) & (F.col("iseffective") == 1))
    words = F.filter(F.split(F.coalesce("keywords", F.lit("")), r"\|", -1), lambda w: w != "")
    return shown.select(
        "sessionid", (F.col("requestmode") == 3).cast("double").alias("label"),
        category(F.col("appid")).alias("app"),
        category(F.col("adspacetype")).alias("slot"),
        category(F.col("provincename")).alias("province"),
        category(F.col("client")).alias("os"),
        category(F.upper("networkmannername")).alias("network"),
        category(F.col("ispname")).alias("carrier"),
        F.array_join(words, " ").alias("keyword_text"),
    )


def click_propensity_model(log: DataFrame, keyword_features: int = 1 << 12) -> DataFrame:
    """Chance that the impression was clicked, for each held-out effective impression or click.

    An impression and its click are separate rows, so the model learns clicks as a
    share of both; the odds of that are the clicks per impression.

    Returns ``(sessionid, p_click, clicked)``; ``clicked`` is the observed label.
    """
    from pyspark.ml.feature import HashingTF, Tokenizer

    rows = click_features(log)
    extra = [Tokenizer(inputCol="keyword_text", outputCol="_kw_tokens"),
             HashingTF(inputCol="_kw_tokens", outputCol="_kw_vec", numFeatures=keyword_features)]
    scored = _fit_and_score(rows, ["app", "slot", "province", "os", "network", "carrier"], [], ["_kw_vec"],
                            extra, "p_click", reg=0.05)
    per_impression = F.least(F.col("p_click") / F.greatest(1 - F.col("p_click"), F.lit(1e-12)), F.lit(1.0))
    return scored.select("sessionid", per_impression.alias("p_click"), F.col("label").cast("int").alias("clicked"))


def area_under_roc(scored: DataFrame, score: str, label: str) -> float:
    """Area under the ROC curve of ``score`` against a 0/1 ``label``, computed distributed."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC")
    return ev.evaluate(scored.select(F.col(score).cast("double"), F.col(label).cast("double")))
