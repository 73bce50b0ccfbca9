"""Order helpers against brute-force pandas results.

The input has one key holding a third of the rows, so its rows span several
ranges and blocks, plus ranges that end up empty when partitions outnumber rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from clickpulse.operators.sequence import lag_within_key, number_rows, prefix_max_before


def _frame(n: int, seed: int) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    keys = np.where(rng.random(n) < 1 / 3, "hot", [f"k{i}" for i in rng.integers(0, 40, n)])
    return pd.DataFrame({
        "key": keys,
        "t": rng.integers(0, 50, n).astype("int64"),
        "seq": rng.permutation(n).astype("int64"),
        "v": rng.integers(-5, 100, n).astype("int64"),
    })


@pytest.mark.parametrize("partitions", [1, 7, 64])
def test_number_rows_with_running_sum(spark, partitions):
    pdf = _frame(600, 1)
    out = number_rows(spark.createDataFrame(pdf), ["t", "seq"], sum_col="v", partitions=partitions).toPandas()
    want = pdf.sort_values(["t", "seq"]).reset_index(drop=True)
    want["pos"] = np.arange(1, len(want) + 1)
    want["running"] = want["v"].cumsum()
    got = out.sort_values(["t", "seq"]).reset_index(drop=True)
    assert got["pos"].tolist() == want["pos"].tolist()
    assert got["running"].tolist() == want["running"].tolist()


@pytest.mark.parametrize("block", [1, 60, 1_000])
def test_prefix_max_before(spark, block):
    pdf = _frame(500, 2)
    out = prefix_max_before(spark.createDataFrame(pdf), "seq", "v", "m", block=block).toPandas()
    want = pdf.sort_values("seq").reset_index(drop=True)
    want["m"] = want["v"].cummax().shift(1)
    got = out.sort_values("seq").reset_index(drop=True)
    assert got["m"].fillna(-999).tolist() == want["m"].fillna(-999).tolist()


@pytest.mark.parametrize("block", [1, 60, 1_000])
def test_lag_within_key(spark, block):
    pdf = _frame(700, 3)
    out = lag_within_key(spark.createDataFrame(pdf), "key", "seq", "v", "prev_v", block=block).toPandas()
    want = pdf.sort_values(["key", "seq"]).reset_index(drop=True)
    want["prev_v"] = want.groupby("key")["v"].shift(1)
    want["has_prev"] = want.groupby("key").cumcount() > 0
    got = out.sort_values(["key", "seq"]).reset_index(drop=True)
    assert got["has_prev"].tolist() == want["has_prev"].tolist()
    assert got["prev_v"].fillna(-999).tolist() == want["prev_v"].fillna(-999).tolist()
