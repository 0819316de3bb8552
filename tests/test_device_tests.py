"""Device rank-sum reports against pandas."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd

from marketlens.plans import tickets
from marketlens.sources.tables import scan_table


def _u_greater(x: np.ndarray, y: np.ndarray) -> float:
    ranks = pd.Series(np.concatenate([x, y])).rank().to_numpy()
    return float(ranks[: len(x)].sum() - len(x) * (len(x) + 1) / 2)


def test_device_tests_match_pandas(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    orders, events, rates = (scan_table(spark, root, t) for t in ("ticket_orders", "ticket_events", "exchange_rates"))
    clean = tickets.clean_ticket_orders(orders, events, rates)
    autumn = clean.where("season = 'autumn'").select("device_type_canonical", "user_id", "days_since_prev").toPandas()

    freq = tickets.device_order_frequency_test(clean).first()
    per_user = autumn.groupby(["device_type_canonical", "user_id"]).size()
    x, y = per_user.loc["mobile"].to_numpy(float), per_user.loc["desktop"].to_numpy(float)
    assert (freq["n_mobile"], freq["n_desktop"]) == (len(x), len(y))
    assert freq["u"] == _u_greater(x, y) and freq["median_mobile"] == float(np.median(x))

    gap = tickets.device_order_gap_test(clean).first()
    g = autumn.dropna(subset=["days_since_prev"])
    x = g[g.device_type_canonical == "mobile"].days_since_prev.to_numpy(float)
    y = g[g.device_type_canonical == "desktop"].days_since_prev.to_numpy(float)
    assert (gap["n_mobile"], gap["n_desktop"]) == (len(x), len(y))
    assert gap["u"] == _u_greater(x, y) and math.isclose(gap["mean_mobile"], x.mean())
