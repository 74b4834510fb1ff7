"""Exact medians against Python's, with repeated, negative and missing values."""

import statistics

from probestats.operators.medians import value_stats


def test_median_of_each_group(spark):
    groups = {"odd": [3.0, 1.5, 1.5], "even": [-2.5, 7.25, 7.5, 100.0], "one": [0.0], None: [5.0, 6.0, 6.0, 9.5], "hot": [i * 0.37 % 50 for i in range(999)]}
    rows = [(k, v) for k, values in groups.items() for v in values] + [("none", None), ("odd", None)]
    found = {r.k: r for r in value_stats(spark.createDataFrame(rows, "k string, v double"), ["k"], "v").collect()}
    assert set(found) == set(groups)
    for key, values in groups.items():
        assert found[key].n == len(values) and found[key].least == min(values) and found[key].greatest == max(values)
        assert abs(found[key].median - statistics.median(values)) < 1e-9
        assert abs(found[key]["mean"] - statistics.fmean(values)) < 1e-9
