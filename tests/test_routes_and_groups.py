"""Percentiles of routes, the regression of delivery times, and seller communities against direct calculations."""

import os
import random
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from orderlens import jobs
from orderlens.plans import communities, drivers, routes
from orderlens.sources.readers import load_dataset, load_table
from orderlens.sources.schemas import SELLERS

DELIVERIES = """
WITH d AS (SELECT DISTINCT * FROM '{0}/shop_orders.parquet' WHERE order_status = 'delivered'),
r AS (SELECT DISTINCT order_id, seller_state FROM '{0}/order_items.parquet' LEFT JOIN '{0}/sellers.parquet' USING (seller_id))
SELECT seller_state, customer_state, strftime(order_purchase_timestamp, '%Y-%m') AS month,
       epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400 AS days
FROM d JOIN r USING (order_id) LEFT JOIN '{0}/buyers.parquet' USING (customer_id) WHERE days IS NOT NULL
"""


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_percentiles_are_within_one_point_of_rank(spark, data_dir, scratch, scale):
    root = os.path.join(data_dir, scale)
    times = defaultdict(list)
    for seller, buyer, month, days in duckdb.sql(DELIVERIES.format(root)).fetchall():
        times[seller, buyer, None].append(days)
        if "2022-03" <= month <= "2022-08":
            times[seller, buyer, "some"].append(days)
    whole = jobs.delivery_time_percentiles(spark, root).collect()
    summaries = routes.route_summaries(load_dataset(spark, root), load_table(spark, root, SELLERS))
    part = routes.route_percentiles(summaries, "2022-03", "2022-08").collect()
    assert len(whole) + len(part) == len(times)
    for rows, which in ((whole, None), (part, "some")):
        for r in rows:
            exact = np.array(times[r.seller_state, r.buyer_state, which])
            assert r.deliveries == len(exact) and exact.min() <= r.p50 <= r.p90 <= r.p99 <= exact.max()
            for p, value in ((50, r.p50), (90, r.p90), (99, r.p99)):
                assert (exact <= value + 1e-9).mean() * 100 >= p - 1 and (exact >= value - 1e-9).mean() * 100 >= 99 - p


def test_regression_equals_numpy(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = np.array(drivers.delivery_observations(load_dataset(spark, root), load_table(spark, root, SELLERS)).collect(), float)
    x, y = rows[:, :-1] / [1, 1, 1000, 1, 1, 1], rows[:, -1] / 86400e6
    want, error = np.linalg.lstsq(x, y)[:2]
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * error / (len(x) - 6))
    got = jobs.delay_drivers(spark, root).collect()
    assert [r.factor for r in got] == list(drivers.FACTORS) and {r.observations for r in got} == {len(x)}
    assert np.allclose([r.days for r in got], want) and np.allclose([r.std_error for r in got], errors)


def test_coefficients_that_can_be_traded_are_missing():
    # The third factor is twice the second; the first one is still certain.
    x = np.array([[1, 0, 0], [1, 1, 2], [1, 3, 6], [1, 4, 8]], int)
    y = np.array([5, 7, 11, 13], int)
    found = drivers.least_squares((x.T @ x).tolist(), (x.T @ y).tolist(), int(y @ y), 4)
    assert found == [(5, 0.0), (None, None), (None, None)]
    assert drivers.least_squares([[0, 0], [0, 0]], [0, 0], 0, 0) == [(None, None)] * 2


def modularity(links, groups):
    total = 2 * sum(links.values())
    inside, degree = Counter(), Counter()
    for (a, b), w in links.items():
        degree[groups[a]] += w
        degree[groups[b]] += w
        inside[groups[a]] += 2 * w * (groups[a] == groups[b])
    return sum(inside[c] / total - (degree[c] / total) ** 2 for c in degree)


def one_by_one(links):
    """Nodes in order each move to the best community until none gains."""
    near, degree = defaultdict(dict), Counter()
    for (a, b), w in links.items():
        near[a][b] = near[b][a] = w
        degree[a] += w
        degree[b] += w
    total, groups, size = 2 * sum(links.values()), {a: a for a in near}, Counter(degree)
    moved = True
    while moved:
        moved = False
        for a in sorted(near):
            size[groups[a]] -= degree[a]
            weight = Counter({groups[a]: 0})
            for b, w in near[a].items():
                weight[groups[b]] += w
            gain = {c: w - degree[a] * size[c] / total for c, w in weight.items()}
            best = max(gain, key=gain.get)
            if gain[best] > gain[groups[a]] + 1e-9:
                groups[a], moved = best, True
            size[groups[a]] += degree[a]
    return groups


def test_communities_are_as_good_as_moving_one_by_one(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    links = {(r.a, r.b): r.weight for r in communities.seller_links(load_dataset(spark, root)).collect()}
    rows = jobs.seller_communities(spark, root).collect()
    groups = {r.seller_id: r.community for r in rows}
    assert groups.keys() == {s for pair in links for s in pair}
    sizes = Counter(groups.values())
    assert all(r.sellers == sizes[r.community] and r.community <= r.seller_id for r in rows)
    assert modularity(links, groups) >= 0.8 * modularity(links, one_by_one(links))


def test_planted_groups_are_found(spark):
    rng = random.Random(2)
    links = Counter()
    for g in range(6):
        for _ in range(120):
            a, b = sorted(rng.sample(range(12), 2))
            links[f"{g}-{a:02}", f"{g}-{b:02}"] += 1
    for g in range(4):  # the last two groups have no link to others
        links[f"{g}-00", f"{(g + 1) % 4}-01"] += 1
    found = communities.find_communities(spark.createDataFrame([(min(p), max(p), w) for p, w in links.items()], "a string, b string, weight long")).collect()
    members = defaultdict(set)
    for r in found:
        members[r.community].add(r.node[0])
    assert len(members) == 6 and all(len(m) == 1 for m in members.values())
