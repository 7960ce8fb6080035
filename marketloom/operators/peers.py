"""The assets whose returns move most closely with each asset's."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.session import shared_folder

PEERS = 10
# Two assets are compared if they have so many months in common.
COMMON_MONTHS = 24
# Symbols a task compares with as many others; their returns are some 30 MB a century.
BLOCK = 4096
# Rows of a block whose correlations are held at once.
_ROWS = 128
# Correlations that agree to so many decimals are equal.
_DECIMALS = 10


def _exact(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Correlation of each row of ``x`` with that of ``y`` over the months that neither misses; NaN if one is constant there."""
    both = ~(np.isnan(x) | np.isnan(y))
    n = both.sum(axis=1)
    centred = []
    for side in (x, y):
        kept = np.where(both, side, 0.0)
        constant = np.where(both, side, np.inf).min(axis=1) == np.where(both, side, -np.inf).max(axis=1)
        away = np.where(both, side - (kept.sum(axis=1) / n)[:, None], 0.0)
        size = np.sqrt((away**2).sum(axis=1))
        centred.append(away / np.where(constant, np.nan, size)[:, None])
    return (centred[0] * centred[1]).sum(axis=1)


def correlations(x: np.ndarray, y: np.ndarray, months: int = COMMON_MONTHS) -> tuple[np.ndarray, np.ndarray]:
    """Common months and correlation of every row of ``x`` with every row of ``y``; NaN where two rows can't be compared.

    Sums over the common months of all pairs are matrix products.  Where a
    series hardly varies over them, those sums lose too many digits, and the pair is computed by itself.
    """
    has_x, has_y = (~np.isnan(x)).astype(float), (~np.isnan(y)).astype(float)
    a, b = np.nan_to_num(x), np.nan_to_num(y)
    n = has_x @ has_y.T
    enough = n >= months
    size = np.where(enough, n, 1.0)
    sum_a, sum_b, square_a, square_b = a @ has_y.T, has_x @ b.T, (a * a) @ has_y.T, has_x @ (b * b).T
    var_a, var_b = square_a - sum_a**2 / size, square_b - sum_b**2 / size
    sure = (var_a > 1e-6 * square_a) & (var_b > 1e-6 * square_b)
    spread = np.sqrt(np.where(sure, var_a * var_b, 1.0))
    found = np.where(enough & sure, (a @ b.T - sum_a * sum_b / size) / np.where(spread > 0, spread, 1.0), np.nan)
    i, j = np.nonzero(enough & ~(sure & (spread > 0)))
    for at in range(0, len(i), _ROWS * 32):
        part = slice(at, at + _ROWS * 32)
        found[i[part], j[part]] = _exact(x[i[part]], y[j[part]])
    return n.astype(np.int64), np.clip(found, -1.0, 1.0)


def _matrix(pdf: pd.DataFrame, first: int, width: int) -> np.ndarray:
    """One row per symbol and one column per month, around each symbol's median; NaN where it has no return."""
    out = np.full((len(pdf), width), np.nan)
    for row, (months, values) in enumerate(zip(pdf["months"], pdf["returns"])):
        out[row, np.asarray(months) - first] = np.asarray(values) - np.median(values)
    return out


def nearest_peers(monthly: DataFrame, peers: int = PEERS, months: int = COMMON_MONTHS, block: int = BLOCK) -> DataFrame:
    """symbol, peer, months, correlation: for each symbol the ``peers`` others with the highest correlation of ``monthly_return``.

    Only pairs with ``months`` common months count, over which neither is constant.  Equal
    correlations go by peer.

    Symbols are dealt into blocks.  A task compares two blocks by matrix products and keeps the best
    peers of each symbol alone, so pairs are never rows.  The peers of most assets correlate
    weakly, which is why no hashing of similar series comes first: it would miss them.
    """
    shared_folder(monthly.sparkSession)
    number = (F.year("month_end") * 12 + F.month("month_end")).alias("month")
    entry = F.struct(number, F.col("monthly_return").alias("value"))
    known = monthly.filter("monthly_return is not null").groupBy("symbol").agg(F.sort_array(F.collect_list(entry)).alias("series"))
    series = known.select("symbol", F.col("series.month").alias("months"), F.col("series.value").alias("returns"))
    series = series.filter((F.size("months") >= months) & (F.array_min("returns") < F.array_max("returns"))).checkpoint()
    blocks = max(1, -(-series.count() // block))
    dealt = series.withColumn("block", F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    met = met.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("symbol", ignore_index=True)
        first = min(m[0] for m in pdf["months"])
        width = max(m[-1] for m in pdf["months"]) - first + 1
        sides = [pdf[pdf["block"] == b] for b in sorted({pdf["low"][0], pdf["high"][0]})]
        data = [(side["symbol"].to_numpy(), _matrix(side, first, width)) for side in sides]
        found = [pd.DataFrame({"symbol": [], "peer": [], "months": [], "correlation": []})]
        for (names, x), (others, y) in zip(data, data[::-1]):
            for at in range(0, len(names) if len(others) else 0, _ROWS):
                n, c = correlations(x[at : at + _ROWS], y, months)
                own = names[at : at + _ROWS]
                c[own[:, None] == others] = np.nan
                rank = np.where(np.isnan(c), -np.inf, np.round(c, _DECIMALS))
                least = np.partition(rank, -min(peers, len(others)), axis=1)[:, -min(peers, len(others))]
                i, j = np.nonzero((rank >= least[:, None]) & (rank > -np.inf))
                order = np.lexsort((j, -rank[i, j], i))
                i, j = i[order], j[order]
                best = np.arange(len(i)) - np.searchsorted(i, i) < peers
                i, j = i[best], j[best]
                found.append(pd.DataFrame({"symbol": own[i], "peer": others[j], "months": n[i, j], "correlation": c[i, j]}))
        return pd.concat(found)

    near = met.groupBy("low", "high").applyInPandas(compare, "symbol string, peer string, months long, correlation double")
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(F.round("correlation", _DECIMALS).desc(), "peer"))
    return near.withColumn("rank", rank).filter(F.col("rank") <= peers).drop("rank")
