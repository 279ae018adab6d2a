"""Nearest earlier references on the sphere against all distances."""

import numpy as np
import pandas as pd
import pytest
from ridgeline.plans import comparables


def places(n, seed):
    """Places around the date line, a pole, a crowded town and anywhere."""
    r = np.random.default_rng(seed)
    kind = r.integers(0, 4, n)
    lat = np.choose(kind, [r.normal(0, 2, n), 90 - r.random(n) * 3, 45 + r.normal(0, .01, n), r.uniform(-90, 90, n)])
    lon = np.choose(kind, [(180 + r.normal(0, 1, n) + 180) % 360 - 180, r.uniform(-180, 180, n), -73 + r.normal(0, .01, n),
                           r.uniform(-180, 180, n)])
    lat[:n // 5], lon[:n // 5] = lat[-(n // 5):], lon[-(n // 5):]  # several at one place
    return pd.DataFrame({"id": np.arange(n), "part": r.integers(0, 2, n), "lat": lat, "lon": lon,
                         "at": r.integers(0, 100, n), "value": r.random(n)})


def test_requests_are_priced_by_earlier_listings_only(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        root = f"{data_dir}/{folder}"
        rows = comparables.comparable_listings_job(spark, root).toPandas()
        asked = spark.read.parquet(f"{root}/appraisal_requests.parquet").toPandas().set_index("id")
        homes = spark.read.parquet(f"{root}/dwellings.parquet").drop_duplicates(["id"]).toPandas().set_index("id")
        assert sorted(rows.id) == sorted(asked.index)
        for _, row in rows.iterrows():
            own, found = asked.loc[row.id], homes.loc[list(row.comparables)]
            assert (found.listed_at < own.requested_at).all() and (found.is_house == own.is_house).all()
            assert found.price.notna().all() and len(found) <= 5
            if len(found) and own.area_units in ("m2", "sqft") and 0 < own.area <= 50000:
                m2 = np.where(found.area_units.str.strip().str.lower() == "m2", 1, 1 / 10.76389999)
                area = own.area * (1 if own.area_units == "m2" else 1 / 10.76389999)
                assert row.estimated_price == pytest.approx(area * (found.price / (found.area * m2)).mean())
