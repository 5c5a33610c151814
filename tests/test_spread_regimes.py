"""Percentiles of spread and depth, with groups cut into small ranges of values."""

from bookframe.operators import monitoring
from helpers import T0, level, snapshots_df


def test_percentiles_occur_and_do_not_depend_on_ranges(spark):
    rows = [("kraken", symbol, T0, [level(100 - i % 13, 1 + i % 7)], [level(101, 1)], i)
            for symbol in ("BTC", None) for i in range(200)]
    rows += [("kraken", "ETH", T0, [], [level(101, 1)], 1), ("kraken", "XRP", T0, [level(2, 3)], [level(1, float("nan"))], 1)]
    snaps = snapshots_df(spark, rows)
    spreads = sorted((1 + i % 13) / ((201 - i % 13) / 2) for i in range(200))
    depths = sorted(2.0 + i % 7 for i in range(200))
    expected = (200, *[v[k - 1] for v in (spreads, depths) for k in (20, 100, 180)])
    for rows_per_bucket in (2, 1000):
        got = {r.symbol: tuple(r)[3:] for r in monitoring.spread_regimes(snaps, 10, rows_per_bucket).collect()}
        crossed = -1 / 1.5
        assert got == {"BTC": expected, None: expected, "XRP": (1, crossed, crossed, crossed, 3.0, 3.0, 3.0)}
