"""Season forecasts: what they may know, and how well they do."""

import numpy as np
from pyspark.sql import functions as F

from ridgeline.plans import forecast


def test_history_holds_strictly_earlier_seasons(spark):
    rows = [(1, 7, 2001, 10.0, 0), (2, 7, 2003, None, 2), (3, 7, 2003, 30.0, 1), (4, 7, 2004, 1.0, 0), (5, 8, 2004, 5.0, 1)]
    d = spark.createDataFrame(rows, "id long, player_id long, season int, poss double, war_class int").withColumns(
        {c: F.lit(1.0) for c in ("mp", "off_def", "pace_impact")})
    got = {r["id"]: r for r in forecast.with_history(d).collect()}
    assert {i: r["n_history"] for i, r in got.items()} == {1: 0, 2: 1, 3: 1, 4: 3, 5: 0}
    assert got[4]["ever_poss"] == 20 and got[4]["last_poss"] == 30 and got[2]["ever_poss"] == 10
    assert got[4]["last_2"] == 0.5 and got[4]["ever_1"] == 1 / 3 and got[5]["ever_poss"] is None


def test_forecasts_beat_class_shares_and_ignore_their_own_season(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.01"
    got = forecast.season_forecast_job(spark, root).toPandas().set_index("id").sort_index()
    records = spark.read.parquet(f"{root}/player_seasons.parquet").dropDuplicates(["id"])
    truth = records.toPandas().set_index("id")
    shares = truth[truth.season < 2020].war_class.value_counts(normalize=True)
    true = truth.war_class[got.index]
    own = [-np.log(p[c]) for p, c in zip(got.p, true)]
    assert len(got) >= 200 and np.mean(own) <= 0.95 * np.mean(-np.log(shares[true]))
    assert max(abs(sum(p) - 1) for p in got.p) < 1e-9 and (got.season >= 2020).all()
    last = truth.season.max()
    changed = records.withColumns({c: F.when(F.col("season") < last, F.col(c)).otherwise(F.lit(9).cast(t)) for c, t in (
        ("poss", "double"), ("off_def", "double"), ("war_class", "int"))})
    changed.write.parquet(f"{tmp_path}/player_seasons.parquet")
    again = forecast.season_forecast_job(spark, str(tmp_path)).toPandas().set_index("id").sort_index()
    assert np.allclose(np.stack(got.p), np.stack(again.p), atol=1e-12)


def test_few_records(spark, data_dir):
    rows = forecast.season_forecast_job(spark, f"{data_dir}/odd").collect()
    assert all(len(r["p"]) == 3 and r["n_history"] > 0 for r in rows)
