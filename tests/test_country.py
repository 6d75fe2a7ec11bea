import math
from itertools import combinations, pairwise

import numpy as np
import pytest

from quarry.plans import country
from quarry.sources.tables import COUNTRY_STATS
from tests.oracle import assert_matches, duck_rows

UNORDERED = [
    (country.country_summary_exact, country.COUNTRY_SUMMARY_EXACT_SQL),
    (country.asia_pop_extremes, country.ASIA_POP_EXTREMES_SQL),
    (country.continent_pop_extremes, country.CONTINENT_POP_EXTREMES_SQL),
    (country.continent_life_exp_trend, country.CONTINENT_LIFE_EXP_TREND_SQL),
    (country.pop_gap_to_continent_mean, country.POP_GAP_TO_CONTINENT_MEAN_SQL),
    (country.gdp_life_exp_correlation, country.GDP_LIFE_EXP_CORRELATION_SQL),
    (country.year_natural_log, country.YEAR_NATURAL_LOG_SQL),
    (country.life_exp_flag, country.LIFE_EXP_FLAG_SQL),
    (country.life_exp_flag_cast, country.LIFE_EXP_FLAG_CAST_SQL),
    (country.year_pop_correlation, country.YEAR_POP_CORRELATION_SQL),
    (country.year_pop_correlation_null_zero, country.YEAR_POP_CORRELATION_NULL_ZERO_SQL),
    (country.life_exp_rounded_mean, country.LIFE_EXP_ROUNDED_MEAN_SQL),
    (country.country_global_means, country.COUNTRY_GLOBAL_MEANS_SQL),
    (country.country_replace_udf, country.COUNTRY_REPLACE_SQL),
    (country.country_replace_native, country.COUNTRY_REPLACE_SQL),
    (country.country_replace_regex, country.COUNTRY_REPLACE_REGEX_SQL),
    (country.ingest_country_stats, country.INGEST_COUNTRY_STATS_SQL),
    (country.largest_increase_per_country, country.LARGEST_INCREASE_PER_COUNTRY_SQL),
    (country.life_exp_change_exact_step, country.LIFE_EXP_CHANGE_EXACT_STEP_SQL),
    (country.income_mobility, country.INCOME_MOBILITY_SQL),
]

# Sorted outputs whose order among equal sort keys is open: compared as multisets,
# then checked for order on the sort key alone.
SORTED = [
    (country.largest_life_exp_increase, country.LARGEST_LIFE_EXP_INCREASE_SQL, "lifeExp_diff", True),
    (country.pop_moving_avg_rows, country.POP_MOVING_AVG_ROWS_SQL, "year", False),
    (country.pop_moving_avg_rows5, country.POP_MOVING_AVG_ROWS5_SQL, "year", False),
    (country.pop_moving_avg_rows_all, country.POP_MOVING_AVG_ROWS_ALL_SQL, "year", False),
    (country.pop_moving_avg_years, country.POP_MOVING_AVG_YEARS_SQL, "year", False),
    (country.pop_moving_avg_years25, country.POP_MOVING_AVG_YEARS25_SQL, "year", False),
    (country.pop_moving_avg_years_all, country.POP_MOVING_AVG_YEARS_ALL_SQL, "year", False),
]


@pytest.mark.parametrize("job,sql", UNORDERED, ids=[j.__name__ for j, _ in UNORDERED])
def test_matches_sql(spark, sf_dir, job, sql):
    assert_matches(job(spark, sf_dir), sql, sf_dir)


def test_top_country_matches_sql(spark, sf_dir):
    df = country.life_exp_increase_top_country(spark, sf_dir)
    assert_matches(df, country.LIFE_EXP_INCREASE_TOP_COUNTRY_SQL, sf_dir, ordered=True)


def _sorted_on(values, descending):
    """Descending with NULLs last, or ascending with NULLs first."""
    nulls = [v is None for v in values]
    known = [v for v in values if v is not None]
    if descending:
        nulls_placed = nulls == sorted(nulls)
        return nulls_placed and all(a >= b for a, b in zip(known, known[1:]))
    nulls_placed = nulls == sorted(nulls, reverse=True)
    return nulls_placed and all(a <= b for a, b in zip(known, known[1:]))


def test_sort_check_rejects_disorder():
    assert _sorted_on([3, 2, None], True)
    assert not _sorted_on([2, 3, None], True)
    assert not _sorted_on([None, 3, 2], True)
    assert _sorted_on([None, 1, 2], False)
    assert not _sorted_on([1, None, 2], False)


@pytest.mark.parametrize("job,sql,col,desc", SORTED, ids=[s[0].__name__ for s in SORTED])
def test_sorted_matches_sql(spark, sf_dir, job, sql, col, desc):
    df = job(spark, sf_dir)
    assert_matches(df, sql, sf_dir)
    values = [r[col] for r in df.select(col).collect()]
    assert _sorted_on(values, desc)


def test_approximate_summary_within_rank_tolerance(spark, sf_dir):
    df = country.country_summary_stats(spark, sf_dir)
    exact = {r["column_name"]: r for r in country.country_summary_exact(spark, sf_dir).collect()}
    names, rows = duck_rows("SELECT year, pop, lifeExp, gdpPercap FROM country_stats", sf_dir)
    for r in df.collect():
        e = exact[r["column_name"]]
        for f in ("n", "min", "max", "min_text", "max_text"):
            assert r[f] == e[f], (r, e)
        for f in ("mean", "stddev"):
            assert (r[f] is None and e[f] is None) or math.isclose(r[f], e[f], rel_tol=1e-9)
        if r["column_name"] not in names:
            assert r["q25"] is None and r["q50"] is None
            continue
        i = names.index(r["column_name"])
        values = sorted(float(x[i]) for x in rows if x[i] is not None)
        n = len(values)
        for q, f in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            target = math.ceil(q * n)
            lo = sum(1 for v in values if v < r[f]) + 1
            hi = sum(1 for v in values if v <= r[f])
            assert r[f] in values
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r["column_name"], f, lo, hi, target)


def least_cost_breaks(years, values):
    """The cheapest of all splits, tried one by one."""
    costs = []
    for k in range(len(years) // 3):
        for cuts in combinations(range(3, len(years) - 2), k):
            bounds = [0, *cuts, len(years)]
            if min(b - a for a, b in pairwise(bounds)) >= 3:
                fits = [np.polyfit(years[a:b] - years[0], values[a:b], 1, full=True)[:2] for a, b in pairwise(bounds)]
                cost = 25 * k + sum(float(rest[0]) if len(rest) else 0.0 for _, rest in fits)
                costs.append((cost, [int(years[c]) for c in cuts], [fit[0] for fit, _ in fits]))
    _, first_years, slopes = min(costs, key=lambda x: x[0])
    return list(zip(first_years, slopes, slopes[1:]))


def test_trend_breaks_match_every_split():
    rng = np.random.default_rng(2)
    for _ in range(60):
        years = np.sort(rng.choice(np.arange(1900, 1960), rng.integers(6, 13), replace=False))
        values = 40 + rng.normal(0, rng.choice([0.5, 8]), len(years)).cumsum()
        found = country.trend_breaks(years.tolist(), values.tolist())
        expected = least_cost_breaks(years, values)
        assert [x[0] for x in found] == [x[0] for x in expected]
        assert np.allclose([x[1:] for x in found], [x[1:] for x in expected])


def test_planted_breaks_are_found(spark, tmp_path):
    """A straight series, a bent one with repeated and unknown rows, and one that is too short."""
    straight = [("a", None, year, 1, 40 + 0.3 * (year - 1952), 1.0) for year in range(1952, 2008, 5)]
    bent = [(" b", None, y, 1, 60.0 + (y - 1952 if y < 1982 else 2 * (1982 - y)), 1.0) for y in range(1952, 2008, 5)]
    odd = [("b", None, 1952, 1, float("nan"), 1.0), ("b", None, None, 1, 9.0, 1.0), bent[3]]
    short = [("c", None, 1952 + 5 * k, 1, 50.0 * (k % 2), 1.0) for k in range(5)]
    rows = spark.createDataFrame(straight + bent + odd + short, COUNTRY_STATS)
    rows.write.parquet(f"{tmp_path}/country_stats.parquet")
    (found,) = country.life_exp_breaks(spark, str(tmp_path)).collect()
    assert found[:2] == ("b", 1982) and np.allclose(found[2:], (1, -2))
