import datetime as dt
import math
from collections import Counter

import numpy as np
import pytest

from bookframe.operators import series as se
from bookframe.operators import snapshots as snap
from bookframe.plans import research
from conftest import sf_dir
from helpers import ramp_rows, snapshots_df


def test_reference_price_and_features_of_ramp_row(spark):
    df = snapshots_df(spark, ramp_rows(1))
    row = snap.level_features(df, 10, "error").first()
    assert row.ref_price == pytest.approx(100.023913043, abs=1e-9)
    f = row.features
    assert len(f) == 40
    assert f[0] == pytest.approx(-0.001238834, abs=1e-9)
    assert f[10] == pytest.approx(0.693147181, abs=1e-9)
    assert f[20] == pytest.approx(0.000760688, abs=1e-9)
    assert f[30] == pytest.approx(0.916290732, abs=1e-9)


def test_invalid_reference_price_raises_or_drops(spark):
    from helpers import T0
    rows = ramp_rows(2) + [("kraken", "BTC", T0, [], [], 99)]
    df = snapshots_df(spark, rows)
    assert snap.reference_price(df, 10, "drop").count() == 2
    with pytest.raises(Exception):
        snap.reference_price(df, 10, "error").collect()


def test_windows_stay_within_symbol(spark):
    rows = [r for r in ramp_rows(6)] + [("kraken", "ETH", *r[2:]) for r in ramp_rows(6)]
    series = se.feature_series(snapshots_df(spark, rows), 10, 1 << 40)
    s = se.samples(se.rolling_zscore(series, 4), series, 3, 1)
    assert {r.symbol: r["count"] for r in s.groupBy("symbol").count().collect()} == {"BTC": 3, "ETH": 3}
    first = s.where("symbol = 'BTC'").orderBy("tick").first()
    assert first.target == pytest.approx(0.009801624, abs=1e-6)


def test_rolling_z_does_not_see_the_future(spark):
    series = se.feature_series(snapshots_df(spark, ramp_rows(8, replace_last_with=10_000)), 10, 1 << 40)
    z = {r.tick: r.z[0] for r in se.rolling_zscore(series, 4).collect()}
    expected = [0.0, 1.0, 1.220683832, 1.332804692, 1.332891130]
    for t, v in enumerate(expected):
        assert z[t] == pytest.approx(v, abs=1e-6)


@pytest.mark.parametrize("chunk", [3, 5, 4096])
def test_chunking_does_not_change_z(spark, chunk):
    series = se.feature_series(snapshots_df(spark, ramp_rows(30, replace_last_with=77)), 10, 1 << 40)
    base = {r.tick: r.z for r in se.rolling_zscore(series, 7, 4096).collect()}
    got = {r.tick: r.z for r in se.rolling_zscore(series, 7, chunk).collect()}
    exp_base = {r.tick: r.z for r in se.expanding_zscore(series, 4096).collect()}
    exp_got = {r.tick: r.z for r in se.expanding_zscore(series, chunk).collect()}
    for t in base:
        assert got[t] == pytest.approx(base[t], abs=1e-9)
        assert exp_got[t] == pytest.approx(exp_base[t], abs=1e-9)


def test_expanding_matches_direct_computation(spark):
    import numpy as np
    series = se.feature_series(snapshots_df(spark, ramp_rows(20, replace_last_with=55)), 10, 1 << 40)
    feats = {r.tick: np.array(r.features) for r in series.collect()}
    z = {r.tick: np.array(r.z) for r in se.expanding_zscore(series, 6).collect()}
    for t in range(20):
        x = np.stack([feats[i] for i in range(t + 1)])
        sd = x.std(axis=0)
        want = np.where(sd > 1e-8, (x[-1] - x.mean(axis=0)) / np.where(sd > 1e-8, sd, 1), 0.0)
        assert np.allclose(z[t], want, atol=1e-6)


def test_forward_return_example(spark):
    from helpers import T0
    rows = []
    for i, p in enumerate([100.0, 101.0, 102.0, 105.0]):
        rows.append(("kraken", "BTC", T0.replace(second=i), [{"price": p, "volume": 1.0}],
                     [{"price": p, "volume": 1.0}], i))
    fr = {r.tick: r.forward_return for r in se.forward_return(snapshots_df(spark, rows), 2, 1 << 40).collect()}
    assert fr[1] == pytest.approx(105 / 101 - 1)
    assert fr[2] is None and fr[3] is None
    with pytest.raises(ValueError):
        se.forward_return(snapshots_df(spark, rows), 0)


def test_bad_window_parameters_raise(spark):
    df = snapshots_df(spark, ramp_rows(3))
    with pytest.raises(ValueError):
        se.training_samples(df, window=1)
    with pytest.raises(ValueError):
        se.training_samples(df, horizon=0)


@pytest.mark.parametrize("chunk", [7, 64])
def test_windows_and_samples_do_not_depend_on_chunks(spark, chunk):
    snaps = snapshots_df(spark, ramp_rows(75) + [("kraken", "ETH", *r[2:]) for r in ramp_rows(33)])
    feats = se.feature_series(snaps, 2, None)
    built = []
    for c in (chunk, 4096):
        z = se.rolling_zscore(feats, 16, c)
        built.append([{(r.symbol, r.tick): (r.window, r["target"] if "target" in r else 0.0) for r in rows.collect()}
                      for rows in (se.sliding_windows(z, feats, 5, c), se.samples(z, feats, 5, 3, c))])
    assert [len(b) for b in built[0]] == [71 + 29, 68 + 26]
    for cut, whole in zip(*built):
        assert cut.keys() == whole.keys()
        for key, (window, target) in cut.items():
            assert np.allclose(window, whole[key][0], atol=1e-6) and target == pytest.approx(whole[key][1])


def test_tasks_are_sized_by_the_windows_they_make(spark):
    feats = se.feature_series(snapshots_df(spark, ramp_rows(75)), 2, None)
    z = se.rolling_zscore(feats, 16)
    for rows in (se.sliding_windows(z, feats, 5, 5, n=75), se.samples(z, feats, 5, 3, 5, n=75)):
        assert rows.rdd.getNumPartitions() == 15 and rows.count() in (71, 68)


def test_only_labelled_samples_are_made(spark):
    feats = se.feature_series(snapshots_df(spark, ramp_rows(75)), 2, None)
    z = se.rolling_zscore(feats, 16)
    labels = spark.createDataFrame([("BTC", t, t * 2) for t in (2, 4, 30, 71, 72)], "symbol string, tick long, batch int")
    every = {r.tick: (r.window, r.target) for r in se.samples(z, feats, 5, 3).collect()}
    got = {r.tick: (r.window, r.target, r.batch) for r in se.samples(z, feats, 5, 3, 16, labels=labels).collect()}
    assert got == {t: (*every[t], t * 2) for t in (4, 30, 71)}


def test_ticks_number_a_series_in_order(spark):
    root = sf_dir("odd")
    number = lambda x: (math.inf if math.isnan(x) else x, math.isnan(x))
    side = lambda levels: [(number(lv[0]), number(lv[1])) for lv in levels]
    expected = Counter()
    series = {}
    for r in spark.read.parquet(f"{root}/l2_snapshots.parquet").collect():
        series.setdefault(r.symbol, []).append((r.timestamp, r.sequence, r.exchange, side(r.bids), side(r.asks)))
    for symbol, rows in series.items():
        expected.update((symbol, tick, *r[:3], len(rows)) for tick, r in enumerate(sorted(rows)))
    assert Counter(map(tuple, research.tick_index(spark, root).collect())) == expected


def test_predictions_become_orders_that_open_and_close(spark):
    series = spark.createDataFrame([("A", t, dt.datetime(2026, 5, 1, 0, 0, t)) for t in range(9)],
                                   "symbol string, tick long, timestamp timestamp")
    signals = spark.createDataFrame([("A", 2, 1), ("A", 5, -1)], "symbol string, tick long, side int")
    orders = research.prediction_orders(signals, series, horizon=3, quantity=2.0).orderBy("order_id").collect()
    start = orders[0].ts_us - 2_000_000
    assert [((r.ts_us - start) // 1_000_000, r.side, r.quantity) for r in orders] == [
        (2, 1, 2.0), (5, -1, 2.0), (5, -1, 2.0), (8, 1, 2.0)]
    assert len({r.order_id for r in orders}) == 4


def test_predictions_are_traded_flat_and_widths_compared(spark):
    root = sf_dir("sf0.01")
    rows = research.prediction_backtest(spark, root).collect()
    assert sum(r.n_signals for r in rows) > 0
    assert all(r.n_fills == 2 * r.n_signals and abs(r.position) < 1e-9 for r in rows)
    sweep = research.model_size_sweep(spark, root, sizes=(4, 8)).collect()
    assert [r.hidden for r in sweep] == [4, 8] and sum(r.chosen for r in sweep) == 1
    assert min(r.val_mse for r in sweep) == next(r.val_mse for r in sweep if r.chosen)


def test_a_split_without_training_samples_raises(spark, out_dir):
    snapshots_df(spark, ramp_rows(50)).write.parquet(f"{out_dir}/l2_snapshots.parquet")
    with pytest.raises(ValueError, match="no training samples"):
        research.holdout_split(spark, out_dir)
