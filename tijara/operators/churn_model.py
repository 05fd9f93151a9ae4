"""A model that predicts which customers will stop buying.

It learns from earlier days whose outcome is known by ``as_of``: customers as
they were on such a day, and whether they bought again in the days after it.
The same features on ``as_of`` give the predictions, so nothing later is used.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tijara.functions.common import broadcast_if_small, is_completed
from tijara.session import materialize

AS_OF, DAYS = dt.date(2025, 10, 2), 90
#: Earlier days that the model learns from, each ``days`` before the one after it.
LESSONS = 3
#: Purchases are counted over so many days before the day of judgement.
SPANS = (90, 180, 365)


class ChurnModel(NamedTuple):
    #: Null if no earlier purchase tells the model anything.
    fitted: PipelineModel | None
    as_of: dt.date
    days: int


def purchase_days(order_lines: DataFrame) -> DataFrame:
    """(store_id, customer_id, day, lines) of completed, dated lines."""
    return (order_lines.where(is_completed() & F.col("order_date").isNotNull())
            .groupBy("store_id", "customer_id", F.col("order_date").alias("day")).agg(F.count(F.lit(1)).alias("lines")))


def customer_states(bought: DataFrame, judged_on: list[dt.date], days: int) -> DataFrame:
    """Features of every customer on each day of ``judged_on``, and whether they stay away for ``days`` after it."""
    on = F.array(*[F.lit(d) for d in judged_on])
    ago = F.datediff("on", "day")
    before = ago >= 0
    states = (bought.withColumn("on", F.explode(on)).where(ago >= -days).groupBy("on", "store_id", "customer_id").agg(
        F.min(F.when(before, ago)).alias("since_last"), F.max(F.when(before, ago)).alias("since_first"), F.count_if(before).alias("purchases"),
        F.sum(F.when(before, F.col("lines"))).alias("lines"), *[F.count_if(before & (ago < s)).alias(f"last_{s}") for s in SPANS],
        (F.count_if(~before) == 0).alias("churned")).where("purchases > 0"))
    # How alive the store is on that day: one row per store and day.
    stores = materialize(states.groupBy("on", "store_id").agg(F.avg((F.col(f"last_{SPANS[0]}") > 0).cast("double")).alias("active")))
    return states.join(broadcast_if_small(stores), ["on", "store_id"])


def _features() -> dict[str, Column]:
    logs = ["since_last", "since_first", "purchases", "lines", *[f"last_{s}" for s in SPANS]]
    rate = F.col("purchases") / (F.col("since_first") + 30)
    return ({f"log_{c}": F.log1p(c) for c in logs}
            | {"log_rate": F.log(rate), "missed": F.log1p(F.col("since_last") * rate), "active_store": F.col("active"),
               "loyal_but_away": F.log1p("since_last") * F.log1p("purchases")})


def train(bought: DataFrame, as_of: dt.date = AS_OF, days: int = DAYS) -> ChurnModel:
    """Learn from ``purchase_days`` up to ``as_of``."""
    past = [as_of - dt.timedelta(days * i) for i in range(1, LESSONS + 1)]
    known = customer_states(bought.where(F.col("day") <= F.lit(as_of)), past, days)
    rows = materialize(known.select(F.col("churned").cast("double").alias("label"), *[c.alias(n) for n, c in _features().items()]))
    if rows.select("label").distinct().count() < 2:
        return ChurnModel(None, as_of, days)
    steps = [VectorAssembler(inputCols=[*_features()], outputCol="features"), LogisticRegression(regParam=0.001, maxIter=50)]
    return ChurnModel(Pipeline(stages=steps).fit(rows), as_of, days)


def predict(bought: DataFrame, model: ChurnModel) -> DataFrame:
    """(store_id, customer_id, churned, probability) of everyone who had bought by the model's day.

    Without a fitted model the probability rises with the days since the last purchase.
    """
    states = customer_states(bought, [model.as_of], model.days)
    keys = ["store_id", "customer_id", "churned"]
    if model.fitted is None:
        return states.select(*keys, (F.col("since_last") / (F.col("since_last") + model.days)).alias("probability"), "since_last")
    scored = model.fitted.transform(states.select(*keys, "since_last", *[c.alias(n) for n, c in _features().items()]))
    return scored.select(*keys, vector_to_array("probability")[1].alias("probability"), "since_last")


def ranking_quality(predicted: DataFrame, by: str) -> float:
    """Area under the ROC curve of ranking churned customers by a column."""
    judge = BinaryClassificationEvaluator(rawPredictionCol="raw", numBins=0)
    return judge.evaluate(predicted.select(F.col("churned").cast("double").alias("label"), F.col(by).cast("double").alias("raw")))
