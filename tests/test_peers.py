"""Nearest assets against a loop over all pairs."""

import random
from datetime import date

import numpy as np
import pytest

from marketloom.operators.peers import correlations, nearest_peers

MONTHS = [date(2015 + m // 12, m % 12 + 1, 28) for m in range(60)]


def series(seed):
    """Returns of forty symbols: some alike, some copies of each other, some with gaps, short or constant."""
    rng = random.Random(seed)
    drivers = [[rng.gauss(0, 0.04) for _ in MONTHS] for _ in range(4)]
    out = {}
    for k in range(34):
        weight = rng.choice([0.2, 0.9, 3.0])
        out[f"S{k:02}"] = [None if rng.random() < 0.1 else weight * x + rng.gauss(0, 0.03) for x in drivers[k % 4]]
    out["TWIN"] = out["TWIN2"] = out["a"] = out["S05"]
    out["FLAT"] = [0.0] * 60
    out["HALF"] = [0.0] * 30 + out["S01"][30:]  # constant wherever the next one has returns
    out["EARLY"] = out["S02"][:30] + [None] * 30
    out["SHORT"] = out["S03"][:20] + [None] * 40
    return out


def all_pairs(returns):
    found = {}
    for a, x in returns.items():
        near = []
        for b, y in returns.items():
            both = [(p, q) for p, q in zip(x, y) if p is not None and q is not None]
            if a == b or len(both) < 24 or any(len(set(side)) == 1 for side in zip(*both)):
                continue
            near.append((-round(float(np.corrcoef(*zip(*both))[0, 1]), 10), b, len(both)))
        found |= {(a, b): (n, -c) for c, b, n in sorted(near)[:10]}
    return found


@pytest.mark.parametrize("block", [4096, 9])
def test_peers_equal_a_loop_over_all_pairs(spark, block):
    returns = series(3)
    rows = [(s, m, x) for s, values in returns.items() for m, x in zip(MONTHS, values)]
    monthly = spark.createDataFrame(rows, "symbol string, month_end date, monthly_return double")
    found = nearest_peers(monthly, block=block).collect()
    expected = all_pairs(returns)
    assert len(found) == len(expected)
    assert {(r.symbol, r.peer): r.months for r in found} == {k: n for k, (n, _) in expected.items()}
    assert {(r.symbol, r.peer): r.correlation for r in found} == pytest.approx({k: c for k, (_, c) in expected.items()}, abs=1e-9)
    assert nearest_peers(monthly.limit(0)).count() == 0


def test_correlation_survives_a_huge_level_and_outliers():
    rng = np.random.default_rng(1)
    x, y = rng.normal(0, 1e-6, (3, 50)) + 4.0, rng.normal(0, 1, (4, 50))
    y[0, 0], x[1, 0] = 1e9, np.nan
    n, found = correlations(x, y)
    for i in range(3):
        for j in range(4):
            both = ~np.isnan(x[i])
            assert n[i, j] == both.sum()
            assert found[i, j] == pytest.approx(np.corrcoef(x[i, both], y[j, both])[0, 1], abs=1e-6)
