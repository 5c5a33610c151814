"""Rolling z-scores against direct arithmetic, around values far from the rest."""

import numpy as np
import pytest

from bookframe.operators import series


def z_directly(values: np.ndarray, frame: int) -> np.ndarray:
    z = np.zeros_like(values)
    for i in range(len(values)):
        seen = values[max(i - frame + 1, 0):i + 1].astype(np.longdouble)
        sd = np.sqrt(((seen - seen.mean(axis=0)) ** 2).mean(axis=0))
        ok = sd > series.SD_FLOOR
        z[i, ok] = ((values[i] - seen.mean(axis=0))[ok] / sd[ok]).astype(float)
    return z


@pytest.mark.parametrize("outlier", [1e2, 1e4, 1e6])
@pytest.mark.parametrize("frame", [2, 7, 64, 500])
def test_an_outlier_leaves_no_error_behind(outlier, frame):
    values = np.random.default_rng(1).normal(0, 1e-4, (400, 3))
    values[50, 0] = values[51, 1] = outlier
    values[120:, 2] = 0.25  # constant: no deviation, so no score
    found = series._rolling_z(values, frame)
    assert np.abs(found - z_directly(values, frame)).max() < 1e-6
    if frame < 200:
        assert (found[120 + frame:, 2] == 0).all()


def test_rolling_scores_do_not_depend_on_chunks(spark):
    values = np.random.default_rng(2).normal(0, 1e-4, (90, 2))
    values[20] = 1e6
    rows = [("BTC", i, None, 1.0, v.tolist(), 90) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "symbol string, tick long, timestamp timestamp, ref_price double, "
                                     "features array<double>, n_rows long")
    found = series.rolling_zscore(df, frame=16, chunk=13).orderBy("tick").collect()
    assert np.abs(np.array([r.z for r in found]) - z_directly(values, 16)).max() < 1e-6
