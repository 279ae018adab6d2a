"""What the model jobs promise about their results, on the small tables."""

import numpy as np
import pytest

from ridgeline.plans import cells, diagnosis


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_diagnosis_forest_votes_and_calibration(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    votes = diagnosis.random_forest(spark, root).toPandas().set_index("id")
    assert np.allclose(votes.p1 * 10, votes.votes1) and ((votes.votes1 > 5) == (votes.prediction == 1)).all()
    q = diagnosis.platt_calibration(spark, root).toPandas().set_index("id")
    assert np.allclose(q.q0 + q.q1, 1)
    order = votes.p1[q.index]
    assert (np.diff(q.q1[order.sort_values(kind="stable").index]) >= -1e-12).all()


def test_smote_rows_lie_between_a_sample_and_a_neighbour(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    made = cells.smote(spark, root).toPandas()
    base = diagnosis.repaired(spark, root).toPandas().set_index("id")
    sizes = base.diagnosis.value_counts()
    rare = base[base.diagnosis == sizes.idxmin()][cells.MEASURES]
    assert len(made) == sizes.max() - sizes.min() and made.t.between(0, 1, inclusive="left").all()
    b, n = rare.loc[made.base_id].to_numpy(), rare.loc[made.neighbour_id].to_numpy()
    assert np.allclose(made[cells.MEASURES], b + made.t.to_numpy()[:, None] * (n - b))
    far = np.sqrt(((b[:, None, :] - rare.to_numpy()) ** 2).sum(-1))
    far[np.arange(len(made)), rare.index.get_indexer(made.base_id)] = np.inf
    own = far[np.arange(len(made)), rare.index.get_indexer(made.neighbour_id)]
    assert (own <= np.sort(far, axis=1)[:, 4] + 1e-9).all()
