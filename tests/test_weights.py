"""Fitted signal weights against a solver that sees every example by itself, on made-up tables."""

import random
from datetime import date, timedelta

import numpy as np
import pytest

from tests import builders as B
from tidewatch.operators import weights


def by_descent(x, y, penalty):
    """Plain gradient descent with momentum on the written-out loss."""
    w, speed = np.zeros(x.shape[1] + 1), np.zeros(x.shape[1] + 1)
    full = np.column_stack([np.ones(len(x)), x])
    for _ in range(40_000):
        slope = full.T @ (1 / (1 + np.exp(-full @ w)) - y) / len(y)
        slope[1:] += 2 * penalty * w[1:]
        speed = 0.95 * speed - 0.3 * slope
        w = w + speed
    return w


def month_of(at):
    return at.year * 12 + at.month


def made_up(seed):
    rng = random.Random(seed)
    zones = ["baltic_sea", "other", "egypt_land_bridge"]
    cables = [(f"c{i}", zones[i % 3]) for i in range(30)]
    when = lambda: B.T0 + timedelta(days=rng.uniform(0, 180))
    incidents = [{"incident_id": f"i{k}", "cable_id": f"c{int(30 * rng.random() ** 2)}", "status": rng.choice(["cut", "degraded", "planned"]), "detected_at": when()}
                 for k in range(120)]
    weather = [(f"w{k}", rng.choice(zones), rng.random(), False, when()) for k in range(25)]
    news = [(f"n{k}", rng.choice(zones), rng.choice(["low", "high", "urgent"]), "t", f"l{k}", when()) for k in range(15)]
    return cables, incidents, weather, news


@pytest.mark.parametrize("seed", [1, 5])
def test_weights_equal_an_independent_solver(spark, seed):
    cables, incidents, weather, news = made_up(seed)
    tables = B.cables(spark, cables), B.incidents(spark, incidents), B.weather(spark, weather), B.news(spark, news)
    first, last = date(2026, 6, 1), date(2026, 10, 1)
    got = {r.term: r for r in weights.score_weight_fit(*tables, first, last).collect()}
    level, status = {"low": 0.15, "high": 0.75}, {"cut": 1.0, "degraded": 0.4}
    x, y = [], []
    for month in range(month_of(first), month_of(last) + 1):
        for cable, zone in cables:
            own = [i for i in incidents if i["cable_id"] == cable]
            x.append([max([status.get(i["status"], 0) for i in own if month_of(i["detected_at"]) == month], default=0),
                      max([w[2] for w in weather if w[1] == zone and month_of(w[4]) == month], default=0),
                      max([level.get(n[2], 0) for n in news if n[1] == zone and month_of(n[5]) == month], default=0)])
            y.append(any(i["status"] in status and month_of(i["detected_at"]) == month + 1 for i in own))
    want = by_descent(np.array(x, float), np.array(y, float), 0.005)
    assert np.allclose([got[t].fitted_weight for t in ("intercept", "incident", "weather", "news")], want, rtol=1e-4, atol=1e-6)
    assert [got[t].used_weight for t in ("intercept", "incident", "weather", "news")] == [None, 0.5, 0.3, 0.4]


def test_no_rows_when_all_outcomes_are_equal(spark):
    none = B.incidents(spark, []), B.weather(spark, []), B.news(spark, [])
    assert weights.score_weight_fit(B.cables(spark, [("a", "other")]), *none, date(2026, 6, 1), date(2026, 8, 1)).count() == 0
    assert weights.score_weight_fit(B.cables(spark, []), *none, date(2026, 6, 1), date(2026, 8, 1)).count() == 0
