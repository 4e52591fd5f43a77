"""Category baskets, coming buyers and repurchases, against plain Python on small logs."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from shopper_analytics import schemas
from shopper_analytics.plans import categories, dashboard, next_buyers, retention

CLICK, CART, PURCHASE, FAVOURITE = range(4)


def log_of(spark, rows):
    """A log of (shopper, category, brand, day, action) rows."""
    return spark.createDataFrame([(u, 1, c, 1, b, day, a) for u, c, b, day, a in rows], schemas.USER_LOG)


def test_rules_hold_every_frequent_set(spark):
    draw = np.random.default_rng(3)
    rows = [(user, int(c), 1, f"06{1 + user % 3:02}", PURCHASE) for user in range(60) for c in draw.choice(9, 4) if c or user % 2]
    rows += [(user, c, None, "0701", PURCHASE) for user in range(6) for c in (20, 100, 3, 21)]  # a set of four, in text order 100 before 20
    odd = [(1, 55, 1, None, PURCHASE), (1, None, 1, "0701", PURCHASE), (1, 7, 1, "0701", CLICK)]
    baskets = defaultdict(set)
    for user, category, _, day, _ in rows:
        baskets[user, day].add(category)
    held = Counter(part for basket in baskets.values() for n in range(1, 10) for part in combinations(sorted(basket), n))
    expected = {}
    for part, n in held.items():
        for consequent in part if len(part) > 1 and n >= 5 else ():
            rest = tuple(c for c in part if c != consequent)
            confidence = n / held[rest]
            expected[",".join(map(str, rest)), consequent] = (n, pytest.approx(confidence), pytest.approx(confidence * len(baskets) / held[consequent,]))
    found = categories.category_basket_rules(log_of(spark, rows + rows[:50] + odd)).collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in found} == expected and len(found) == len(expected)
    assert ("3,20,21", 100) in expected
    assert categories.category_basket_rules(log_of(spark, [])).count() == 0


def test_brand_moves_and_repurchases_by_hand(spark):
    rows = [
        (1, 5, 10, "0228", PURCHASE), (1, 5, 11, "0228", PURCHASE), (1, 5, 10, "0301", PURCHASE), (1, 5, 10, "0301", PURCHASE), (1, 5, 12, "0401", PURCHASE),
        (2, 5, 10, "0301", PURCHASE), (2, 5, None, "0302", PURCHASE), (2, 6, 10, "0303", PURCHASE), (3, 5, 10, "0401", PURCHASE), (4, 5, 10, "0405", CLICK),
    ]
    log = log_of(spark, rows)
    moves = {tuple(r) for r in categories.brand_switching(log).collect()}
    assert moves == {(5, 10, 10, 1, 0.5), (5, 11, 10, 1, 1.0), (5, 10, 12, 1, 0.5)}
    # Shopper 2 is back after a day, shopper 1 after two (29 February lies between); shopper 3 has had no day to return.
    curve = {tuple(r) for r in retention.category_repurchase_curve(log).collect()}
    assert curve == {(5, 1, 2, 1, 0.5), (5, 2, 1, 1, 0.0)}


def test_cube_counts_conflicting_profiles_under_each(spark):
    log = log_of(spark, [(1, 5, 1, "0601", PURCHASE), (1, 5, 1, "0601", PURCHASE), (1, 6, 1, "0701", PURCHASE), (2, None, 1, "bad", PURCHASE)])
    info = spark.createDataFrame([(1, 1, 0), (1, 1, 0), (1, 8, 1), (2, 0, 2)], schemas.USER_INFO)
    found = {tuple(r)[:4]: tuple(r)[4:] for r in dashboard.purchase_cube(log, info).collect()}
    assert found["all", "all", "all", "all"] == (4, 2) and found["all", "all", "female", "all"] == found["all", "all", "male", ">=50"] == (3, 1)
    assert found["06", "5", "all", "<18"] == (2, 1) and found["unknown", "unknown", "unknown", "unknown"] == (1, 1)
    assert ("06", "6", "all", "all") not in found


def test_coming_buyers_match_plain_gradient_steps(spark):
    draw, rows = np.random.default_rng(8), []
    for user in range(150):
        for _ in range(draw.integers(1, 12)):
            age = int(draw.integers(0, 120))
            day = np.datetime64("2000-11-12") - age
            rows.append((user, 1, 1, str(day)[5:].replace("-", ""), [CLICK, CLICK, CART, PURCHASE, FAVOURITE, None][draw.integers(0, 6)], age))
    rows.append((999, 1, 1, "1112", CLICK, 0))

    def features(end):
        found = {}
        for user in {r[0] for r in rows}:
            seen = [(r[4], r[5] - end) for r in rows if r[0] == user and end <= r[5] < end + 60]
            if seen:
                counts = [sum(a in kinds for a, _ in seen) for kinds in ([CLICK], [CART, FAVOURITE], [PURCHASE])]
                found[user] = np.log1p([np.e - 1, *counts, min(age for _, age in seen)])
        return found

    then, now = features(30), features(0)
    x, y = np.array(list(then.values())), np.array([any(r[0] == u and r[4] == PURCHASE and r[5] < 30 for r in rows) for u in then], float)
    w = np.zeros(5)
    for _ in range(60_000):
        w -= 0.1 * (x.T @ (1 / (1 + np.exp(-x @ w)) - y) / len(y) + 0.001 * w)
    expected = {user: pytest.approx(1 / (1 + np.exp(-v @ w)), abs=1e-6) for user, v in now.items()}
    assert {r["user_id"]: r["prob"] for r in next_buyers.next_month_buyers(log_of(spark, [r[:5] for r in rows])).collect()} == expected
    only_new = next_buyers.next_month_buyers(log_of(spark, [(1, 1, 1, "1112", CLICK)])).collect()
    assert [tuple(r) for r in only_new] == [(1, 0.5)]
    assert next_buyers.next_month_buyers(log_of(spark, [])).count() == 0
