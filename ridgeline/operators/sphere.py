"""Exact nearest neighbours on the sphere, each query with a time limit on its candidates.

A cell of the first search holds a bounded number of references. A query looks at its own
cell and the eight around it. If its k-th neighbour lies nearer than the edge of that field,
the answer is final; otherwise the query looks again with cells four times as wide, and in
the end at all references. Cells wrap around at the date line.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.functions.geo import EARTH_RADIUS_KM
from ridgeline.session import run_dir, ship_package
from ridgeline.sources.tables import read_written, write_table

#: Levels of cells, 360 / 2^level degrees wide: about 150 m to 5,000 km.
LEVELS = range(18, 2, -2)
#: References in the most crowded cell of the first search, and those compared in one task.
CELL_ROWS, BLOCK_ROWS = 2_000, 50_000


def _cell(level: int | Column) -> dict[str, Column]:
    width = F.lit(360.0) / F.pow(F.lit(2.0), F.lit(level) if isinstance(level, int) else level)
    east = F.pmod(F.col("lon") + 180.0, F.lit(360.0))
    return {"cx": F.floor(east / width), "cy": F.floor((F.col("lat") + 90.0) / width)}


def first_level(refs: DataFrame, most: int) -> int:
    """The level with the widest cells of which none holds more than ``most`` references."""
    cells = refs.withColumn("level", F.explode(F.array(*map(F.lit, LEVELS)))).withColumns(_cell(F.col("level")))
    crowded = (cells.groupBy("level", "cx", "cy").count().groupBy("level").agg(F.max("count").alias("n"))
               .filter(F.col("n") <= most).agg(F.min("level")).first()[0])
    return crowded or LEVELS[0]


def edge_km(level: int) -> Column:
    """Distance from a query to the nearest point outside its cell and the eight around it."""
    width = 360.0 / 2 ** level
    lat, east = F.col("lat"), F.pmod(F.col("lon") + 180.0, F.lit(360.0))
    south, north = (F.col("cy") - 1) * width - 90, (F.col("cy") + 2) * width - 90
    sides = F.least(east - (F.col("cx") - 1) * width, (F.col("cx") + 2) * width - east)
    meridian = F.asin(F.cos(F.radians(lat)) * F.sin(F.radians(sides)))
    far = F.lit(math.pi)
    return EARTH_RADIUS_KM * (1 - 1e-9) * F.least(
        meridian, F.when(south > -90, F.radians(lat - south)).otherwise(far),
        F.when(north < 90, F.radians(north - lat)).otherwise(far))


def _haversine(q: pd.DataFrame, r: pd.DataFrame) -> np.ndarray:
    lat, lon = (np.radians(q[c].to_numpy())[:, None] for c in ("lat", "lon"))
    lat2, lon2 = (np.radians(r[c].to_numpy())[None, :] for c in ("lat", "lon"))
    a = np.sin((lat2 - lat) / 2) ** 2 + np.cos(lat) * np.cos(lat2) * np.sin((lon2 - lon) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arctan2(np.sqrt(a), np.sqrt(np.maximum(1 - a, 0)))


def _search(queries: DataFrame, refs: DataFrame, k: int, level: int | None, block: int) -> DataFrame:
    """``queries`` with ``near``: (km, ref, value) of the k nearest in the cells around each."""
    at = {"cx": F.lit(0).cast("long"), "cy": F.lit(0).cast("long")} if level is None else _cell(level)
    cells = ["part", "cx", "cy"]
    refs = refs.withColumns(at)
    sizes = refs.groupBy(*cells).agg(F.ceil(F.count(F.lit(1)) / F.lit(float(block))).cast("int").alias("slices"))
    placed = queries.withColumns(at)
    steps = [0] if level is None else [-1, 0, 1]
    around = F.array(*[F.struct(F.lit(i).alias("x"), F.lit(j).alias("y")) for i in steps for j in steps])
    asked = placed.withColumn("step", F.explode(around)).withColumns({
        "cx": F.pmod(F.col("cx") + F.col("step.x"), F.lit(1 if level is None else 2 ** level)),
        "cy": F.col("cy") + F.col("step.y")}).drop("step")
    asked = asked.join(sizes, cells).withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    held = refs.join(asked.select(*cells).distinct(), cells, "left_semi").join(sizes, cells) \
        .withColumn("slice", F.pmod(F.xxhash64("id"), "slices").cast("int"))

    def nearest(q: pd.DataFrame, r: pd.DataFrame) -> pd.DataFrame:
        out = []
        r = r.sort_values("id")
        for start in range(0, len(q) if len(r) else 0, 64):
            own = q.iloc[start:start + 64]
            km = _haversine(own, r)
            km[r["at"].to_numpy()[None, :] >= own["at"].to_numpy()[:, None]] = np.inf
            limit = np.partition(km, k - 1, axis=1)[:, k - 1:k] if k < len(r) else np.inf
            qi, ri = np.nonzero((km <= limit) & (km < np.inf))
            order = np.lexsort((ri, km[qi, ri], qi))
            qi, ri = qi[order], ri[order]
            first = np.arange(len(qi)) - np.searchsorted(qi, qi) < k
            qi, ri = qi[first], ri[first]
            out.append(pd.DataFrame({"query": own["id"].to_numpy()[qi], "km": km[qi, ri],
                                     "ref": r["id"].to_numpy()[ri], "value": r["value"].to_numpy()[ri]}))
        return pd.concat(out) if out else pd.DataFrame({"query": [], "km": [], "ref": [], "value": []})

    ship_package(queries.sparkSession)
    found = asked.groupBy(*cells, "slice").cogroup(held.groupBy(*cells, "slice")) \
        .applyInPandas(nearest, "query long, km double, ref long, value double")
    order = Window.partitionBy("query").orderBy("km", "ref")
    best = (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .groupBy("query").agg(F.array_sort(F.collect_list(F.struct("km", "ref", "value"))).alias("near")))
    return placed.join(best, placed["id"] == best["query"], "left").drop("query")


def nearest_earlier(queries: DataFrame, refs: DataFrame, k: int, cell_rows: int = CELL_ROWS,
                    block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(id, near): the ``k`` nearest references of every query that are older than it.

    Both tables have id, part, lat, lon (degrees) and ``at``, the references ``value``, which
    ``near`` carries along as (km, ref, value), nearest first and smaller id on ties. Only
    references with the query's ``part`` and a smaller ``at`` count. Ids of queries are unique.
    ``near`` is null without any such reference or with a null place or time.
    """
    spark, out = queries.sparkSession, run_dir(queries.sparkSession, "nearest_earlier")
    start = first_level(refs, cell_rows)
    pending, settled = queries.select("id", "part", "lat", "lon", "at"), None
    for level in [*[z for z in LEVELS if z <= start], None]:
        d = _search(pending, refs, k, level, block_rows)
        final = F.lit(True) if level is None else F.coalesce(
            (F.size("near") == k) & (F.element_at("near", -1)["km"] < edge_km(level)), F.lit(False))
        d = d.withColumn("final", final)
        d = read_written(spark, write_table(d, f"{out}/level-{level}"), schema=d.schema)
        done = d.filter("final").select("id", "near")
        settled = done if settled is None else settled.unionByName(done)
        pending = d.filter("not final").select("id", "part", "lat", "lon", "at")
        if pending.isEmpty():
            break
    return settled
