"""Loss shifts and route changes against plain versions that follow their definitions word by word."""

import datetime as dt
import random
from fractions import Fraction
from functools import lru_cache

import pytest

from probestats.operators import routes, shifts
from probestats.plans import broadband, ping


def plain_parts(values):
    """Sizes of the steady parts of exact fractions."""
    n = len(values)
    mean = Fraction(sum(values), n)
    spread = sum((v - mean) ** 2 for v in values)  # n times the squared deviation
    sums = [abs(sum(values[:k]) - k * mean) for k in range(1, n)]
    if not spread or max(sums) ** 2 <= Fraction("1.358") ** 2 * spread:
        return [n]
    k = sums.index(max(sums)) + 1
    return plain_parts(values[:k]) + plain_parts(values[k:])


def test_parts_equal_an_exact_search():
    rng = random.Random(5)
    for _ in range(300):
        levels = [rng.randrange(4) for _ in range(rng.randrange(1, 4))]
        values = [Fraction(levels[i * len(levels) // 30] * 20 + rng.randrange(9), 100) for i in range(30)][:rng.randrange(1, 31)]
        got = shifts.steady_parts(shifts.np.array(values, float))
        assert [list(got).count(p) for p in range(max(got) + 1)] == plain_parts(values)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_periods_cover_each_unit_day(spark, request, which):
    root, days = request.getfixturevalue(which), {}
    for r in broadband.hourly_loss(spark, root).collect():
        day = days.setdefault((r.unit_id, r.hour.date()), [0, 0])
        day[0], day[1] = day[0] + r.packets_sent, day[1] + r.packets_lost
    want = []
    for unit in {u for u, _ in days}:
        series, before = sorted((d, *days[u, d]) for u, d in days if u == unit and days[u, d][0] > 0), None
        for size in plain_parts([Fraction(lost, sent) for _, sent, lost in series]) if series else []:
            part, series = series[:size], series[size:]
            rate = sum(lost for *_, lost in part) / sum(sent for _, sent, _ in part)
            want.append((unit, part[0][0], part[-1][0], size, rate, None if before is None else rate - before))
            before = rate
    got = sorted(map(tuple, broadband.broadband_loss_shifts(spark, root).collect()), key=str)
    assert [r[:4] for r in got] == [r[:4] for r in sorted(want, key=str)]
    assert all(a[4:] == pytest.approx(b[4:]) for a, b in zip(got, sorted(want, key=str)))


def test_planted_shift_is_found_and_steady_series_stay_whole(spark):
    """Made-up units: one loses more from the eleventh day on, one always the same, one sends nothing."""
    start = dt.datetime(2025, 3, 1, 12)
    rows = [(u, start + dt.timedelta(days=d), sent, lost) for d in range(20) for u, sent, lost in (
        (1, 100, 2 + d % 2 + 30 * (d >= 10)), (2, 100, 5), (3, 0, 0))]
    got = shifts.loss_shifts(spark.createDataFrame(rows, "unit_id long, hour timestamp, packets_sent long, packets_lost long")).collect()
    assert sorted((r.unit_id, r.days, r.first_day.day) for r in got) == [(1, 10, 1), (1, 10, 11), (2, 20, 1)]
    assert sorted(r.change for r in got if r.change is not None) == [pytest.approx(0.3)]


def plain_distance(a, b):
    @lru_cache(None)
    def left(i, j):
        if i == len(a) or j == len(b):
            return len(a) - i + len(b) - j
        same = not a[i] or not b[j] or set(a[i]) & set(b[j])
        return min(left(i + 1, j + 1) + (not same), left(i + 1, j) + 1, left(i, j + 1) + 1)
    return left(0, 0)


def test_distance_equals_trying_all_edits():
    rng = random.Random(2)
    for _ in range(500):
        a, b = ([rng.sample("wxyz", rng.randrange(3)) for _ in range(rng.randrange(7))] for _ in range(2))
        assert routes.route_distance(a, b) == plain_distance(tuple(map(tuple, a)), tuple(map(tuple, b)))


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_route_changes_equal_a_plain_walk(spark, request, which):
    root, seconds = request.getfixturevalue(which), {}
    for r in spark.read.parquet(f"{root}/traceroute_results.parquet").collect():
        if r.prb_id is not None and r.timestamp is not None and r.result:
            route = tuple(tuple(sorted({p["from"] for p in hop.result or [] if p["from"] is not None})) for hop in r.result)
            seconds.setdefault((r.msm_id, r.prb_id), {}).setdefault(r.timestamp, set()).add(route)
    want = {}
    for key, times in seconds.items():
        walk = [(t, *found) for t, found in sorted(times.items()) if len(found) == 1]
        found = [(t, plain_distance(a, b)) for (_, a), (t, b) in zip(walk, walk[1:])]
        if found:
            sizes, changes = [d for _, d in found], [t for t, d in found if d]
            want[key] = (len(found), len(changes), sum(sizes) / len(sizes), max(sizes), max(changes, default=None))
    got = {(r.msm_id, r.prb_id): tuple(r)[2:] for r in ping.route_stability(spark, root).collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)
