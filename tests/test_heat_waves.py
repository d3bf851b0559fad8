"""Heat waves and linked groups against a plain search through all hot days."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from climalytics.operators.groups import linked_groups
from climalytics.plans import climate as C
from climalytics.plans import heat_waves as H
from climalytics.plans import network as N
from climalytics.plans import series as S


def reachable(links: dict) -> list[set]:
    """All sets of linked keys, found by walking from key to key."""
    left, out = set(links), []
    while left:
        found, todo = set(), [next(iter(left))]
        while todo:
            node = todo.pop()
            if node not in found:
                found.add(node)
                todo.extend(links[node])
        left -= found
        out.append(found)
    return out


def test_groups_of_chains_stars_and_chance_links(spark):
    rng = random.Random(4)
    pairs = [(i, i + 1) for i in range(100, 160)] + [(300, i) for i in range(200, 260)] + [(7, 7)]
    pairs += [(rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(140)]
    links = {}
    for a, b in pairs:
        if a != b:
            links.setdefault(a, set()).add(b)
            links.setdefault(b, set()).add(a)
    expected = {n: min(g) for g in reachable(links) for n in g if n != min(g)}
    found = linked_groups(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert len(found) == len(expected) and {r.node: r.first for r in found} == expected
    assert linked_groups(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("where", ["sf_small", "odd_dir"])
def test_heat_waves_match_a_plain_search(spark, request, where):
    data_dir = request.getfixturevalue(where)
    near = {}
    for r in N.neighbour_pairs(spark.read.parquet(f"{data_dir}/weather_stations.parquet")).collect():
        near.setdefault(r.station, []).append(r.neighbour)
    hot = {(r.reading_date, r.station): r.max_temperature
           for r in C.daily_midrange_job(spark, data_dir).where("max_temperature > 25").collect()}
    day = dt.timedelta(1)
    links = {(d, s): [k for k in [(d - day, s), (d + day, s), *((d, n) for n in near.get(s, []))] if k in hot] for d, s in hot}
    expected = {(*min(g), max(d for d, _ in g), len({s for _, s in g}), len(g), max(hot[k] for k in g)) for g in reachable(links)}
    found = [tuple(r) for r in H.regional_heat_waves_job(spark, data_dir).collect()]
    assert len(found) == len(expected) and set(found) == expected
    summer = S.station_climate_indices_job(spark, data_dir).selectExpr("sum(summer_days)").first()[0]
    assert sum(r[4] for r in found) == (summer or 0)
