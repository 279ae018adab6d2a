"""Forecast of a player's season class from the player's earlier seasons alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.operators.classifiers import softmax_fit
from ridgeline.plans.common import seasons
from ridgeline.plans.seasons import MEASURES, MP_RANGE, TARGET

FIRST_SEASON = 2020
CLASSES = [0, 1, 2]
SHARES = [f"{when}_{c}" for when in ("ever", "last") for c in CLASSES[1:]]
#: What a forecast knows: measures and classes of all earlier seasons, and of the last of them.
HISTORY = [*[f"ever_{m}" for m in MEASURES], *[f"last_{m}" for m in MEASURES], *SHARES, "log_history"]
#: The penalty steadies the many overlapping features when few seasons are known.
L2 = 10.0


def with_history(records: DataFrame) -> DataFrame:
    """``records`` with what their players did in strictly earlier seasons.

    Records are summed up per player and season before they are ordered, so the window has one
    row per season however many records a player has. Records of one season share one history,
    which holds none of them. ``n_history`` is 0 and the features are null without any.
    """
    sums = [F.count(F.lit(1)).alias("n")]
    sums += [f(m).alias(f"{k}_{m}") for m in MEASURES for k, f in (("sum", F.sum), ("n", F.count))]
    sums += [F.count_if(F.col(TARGET) == c).alias(f"n_{c}") for c in CLASSES[1:]]
    d = records.groupBy("player_id", "season").agg(*sums)
    before = Window.partitionBy("player_id").orderBy("season").rangeBetween(Window.unboundedPreceding, -1)
    prior = Window.partitionBy("player_id").orderBy("season")

    def mean(part: str, size: str) -> dict:
        return {"ever": F.try_divide(F.sum(part).over(before), F.sum(size).over(before)),
                "last": F.lag(F.try_divide(part, size)).over(prior)}

    cols = {"n_history": F.coalesce(F.sum("n").over(before), F.lit(0)).cast("long")}
    for m in MEASURES:
        cols |= {f"{k}_{m}": x for k, x in mean(f"sum_{m}", f"n_{m}").items()}
    for c in CLASSES[1:]:
        cols |= {f"{k}_{c}": x for k, x in mean(f"n_{c}", "n").items()}
    past = d.select("player_id", "season", *[x.alias(k) for k, x in cols.items()])
    return records.join(past.withColumn("log_history", F.log1p("n_history")), ["player_id", "season"])


def season_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """Class probabilities of every season from 2020 on whose player has earlier ones.

    A softmax model learns from the seasons before 2020 and their histories. Measures missing
    throughout a history take the train records' means. Without train records that have a
    history all classes are equally likely.
    """
    d = seasons(spark, root).withColumn("mp", F.when(F.col("mp").between(*MP_RANGE), F.col("mp")))
    d = with_history(d).filter(F.col("n_history") > 0)
    train, recent = d.filter(F.col("season") < FIRST_SEASON), d.filter(F.col("season") >= FIRST_SEASON)
    means = train.agg(*[F.avg(c).alias(c) for c in HISTORY]).first().asDict()
    means = {c: v if v is not None else 0.0 for c, v in means.items()}
    if train.isEmpty():
        chances = {c: F.lit(1.0 / len(CLASSES)) for c in CLASSES}
    else:
        model = softmax_fit(train.fillna(means), HISTORY, TARGET, l2=L2)
        p = model.probabilities()
        chances = {c: p[i] for i, c in enumerate(model.fitted["labels"])}
    p = F.array(*[chances.get(c, F.lit(0.0)) for c in CLASSES])
    return recent.fillna(means).select("id", "player_id", "season", "n_history", p.alias("p")).withColumn(
        "prediction", (F.array_position("p", F.array_max("p")) - 1).cast("int"))
