"""Analyses of the country panel: one measurement per country and five-year period.

Countries are exact strings: spellings that differ by case or surrounding blanks are
different countries, and no text is normalised. Every job reads the whole table with
its declared schema; filters on ``country``, ``continent`` or ``year`` are pushed into
the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import (
    flag_above,
    flag_above_keep_null,
    natural_log,
    replace_literal,
    replace_pattern,
)
from quarry.functions.udfs import replace_literal_udf
from quarry.operators.panel import (
    exact_step_change,
    largest_change_per_entity,
    moving_average_rows,
    moving_average_span,
    ordered_by,
    previous_row_change,
)
from quarry.operators.quality import drop_exact_repeats
from quarry.operators.joins import join_bounded
from quarry.operators.sequences import in_blocks, with_earlier
from quarry.operators.stats import correlation, extremes, means, pearson, rounded_mean, summary, weighted_mean
from quarry.sources import output_dir, read_table, write_table

FOCUS_COUNTRY = "Dorbababaia"
COLUMNS = ["country", "continent", "year", "pop", "lifeExp", "gdpPercap"]


def _panel(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "country_stats")


def country_summary_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, stddev, extremes and approximate quartiles of every panel column."""
    return summary(_panel(spark, base_dir), COLUMNS)


def _summary_sql(table: str, numeric: list[str], text: list[str]) -> str:
    parts = []
    for c in text + numeric:
        q = f'"{c}"'
        if c in numeric:
            quart = ", ".join(
                f"CAST(percentile_disc({p}) WITHIN GROUP (ORDER BY {q}) AS DOUBLE) AS q{int(p * 100)}"
                for p in (0.25, 0.5, 0.75)
            )
            parts.append(
                f"SELECT '{c}' AS column_name, count({q}) AS n, avg({q}) AS mean, "
                f"stddev_samp({q}) AS stddev, CAST(min({q}) AS DOUBLE) AS min, {quart}, "
                f"CAST(max({q}) AS DOUBLE) AS max, CAST(NULL AS VARCHAR) AS min_text, "
                f"CAST(NULL AS VARCHAR) AS max_text FROM {table}"
            )
        else:
            nulls = ", ".join(
                f"CAST(NULL AS DOUBLE) AS {n}"
                for n in ("mean", "stddev", "min", "q25", "q50", "q75", "max")
            )
            parts.append(
                f"SELECT '{c}' AS column_name, count({q}) AS n, {nulls}, "
                f"min({q}) AS min_text, max({q}) AS max_text FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


COUNTRY_SUMMARY_EXACT_SQL = _summary_sql(
    "country_stats", ["year", "pop", "lifeExp", "gdpPercap"], ["country", "continent"]
)


def country_summary_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same column summary with exact discrete quartiles."""
    return summary(_panel(spark, base_dir), COLUMNS, exact=True)


ASIA_POP_EXTREMES_SQL = """
SELECT max(pop) AS max_pop, min(pop) AS min_pop FROM country_stats WHERE continent = 'Asia'
"""


def asia_pop_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest and smallest population over the rows of continent 'Asia' (exact match)."""
    rows = _panel(spark, base_dir).where(F.col("continent") == "Asia")
    return extremes(rows, "pop")


CONTINENT_POP_EXTREMES_SQL = """
SELECT continent, max(pop) AS max_pop, min(pop) AS min_pop FROM country_stats GROUP BY continent
"""


def continent_pop_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest and smallest population per continent string, NULL its own group."""
    return extremes(_panel(spark, base_dir), "pop", by=["continent"])


CONTINENT_LIFE_EXP_TREND_SQL = """
SELECT continent, year, count(lifeExp) AS n_life_exp, avg(lifeExp) AS mean_life_exp,
       sum(CASE WHEN pop IS NOT NULL THEN lifeExp * pop END)
         / nullif(sum(CASE WHEN lifeExp IS NOT NULL THEN CAST(pop AS DOUBLE) END), 0)
         AS pop_weighted_life_exp
FROM country_stats GROUP BY continent, year
"""


def continent_life_exp_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per continent and period: rows with a known life expectancy, its plain mean, and
    its mean weighted by population (the life expectancy of an average inhabitant).

    Continent strings are exact, NULL continents and NULL years form their own groups.
    One aggregation with partial results per task, so a continent holding a third of
    the rows costs one partial row per task.
    """
    return _panel(spark, base_dir).groupBy("continent", "year").agg(
        F.count("lifeExp").alias("n_life_exp"),
        F.avg("lifeExp").alias("mean_life_exp"),
        weighted_mean("lifeExp", "pop").alias("pop_weighted_life_exp"),
    )


POP_GAP_TO_CONTINENT_MEAN_SQL = """
WITH y AS (SELECT country, continent, pop FROM country_stats WHERE year = 2007),
     m AS (SELECT continent, avg(pop) AS continent_mean_pop FROM y GROUP BY continent)
SELECT y.country, y.continent, y.pop, m.continent_mean_pop, y.pop - m.continent_mean_pop AS pop_gap
FROM y LEFT JOIN m ON y.continent = m.continent
"""


def pop_gap_to_continent_mean(spark: SparkSession, base_dir: str, year: int = 2007) -> DataFrame:
    """Each country's population in ``year`` against the mean of its continent.

    The comparison between countries of a continent without listing every pair: one
    row per panel row of the year, so the output grows with the input, not with its
    square. The continent means are one grouped aggregation; that result has one row
    per continent string and is broadcast after its size is checked. Rows with no
    continent get no mean; repeated rows count as often as they occur.
    """
    rows = _panel(spark, base_dir).where(F.col("year") == year).select("country", "continent", "pop")
    mean_by_continent = rows.groupBy("continent").agg(F.avg("pop").alias("continent_mean_pop"))
    joined = join_bounded(rows, mean_by_continent.where(F.col("continent").isNotNull()), "continent")
    return joined.select(
        "country",
        "continent",
        "pop",
        "continent_mean_pop",
        (F.col("pop") - F.col("continent_mean_pop")).alias("pop_gap"),
    )


GDP_LIFE_EXP_CORRELATION_SQL = """
SELECT continent, year, count(gdpPercap + lifeExp) AS n_pairs,
       regr_sxy(lifeExp, gdpPercap) / nullif(sqrt(regr_sxx(lifeExp, gdpPercap) * regr_syy(lifeExp, gdpPercap)), 0)
         AS gdp_life_exp_corr
FROM country_stats GROUP BY continent, year
"""


def gdp_life_exp_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per continent and period: Pearson correlation of GDP per person and life
    expectancy over the rows where both are known, and the number of such rows.

    NULL with fewer than two pairs or when either measure is constant. One grouped
    aggregation of co-moments, partial per task.
    """
    both = F.col("gdpPercap").isNotNull() & F.col("lifeExp").isNotNull()
    return _panel(spark, base_dir).groupBy("continent", "year").agg(
        F.count(F.when(both, 1)).alias("n_pairs"),
        pearson(F.col("gdpPercap").cast("double"), F.col("lifeExp").cast("double")).alias("gdp_life_exp_corr"),
    )


YEAR_NATURAL_LOG_SQL = """
SELECT country, year, CASE WHEN year > 0 THEN ln(year) END AS log_year FROM country_stats
"""


def year_natural_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Natural logarithm of the year on every row."""
    panel = _panel(spark, base_dir)
    return panel.select("country", "year", natural_log("year").alias("log_year"))


LIFE_EXP_FLAG_SQL = """
SELECT *, CASE WHEN lifeExp > 50 THEN 1 ELSE 0 END AS adv_col FROM country_stats
"""


def life_exp_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row with ``adv_col`` = 1 when life expectancy is above 50, else 0."""
    return _panel(spark, base_dir).withColumn("adv_col", flag_above("lifeExp", 50))


LIFE_EXP_FLAG_CAST_SQL = """
SELECT *, CAST(lifeExp > 50 AS INTEGER) AS adv_col FROM country_stats
"""


def life_exp_flag_cast(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same flag as a cast comparison: NULL life expectancy gives NULL."""
    return _panel(spark, base_dir).withColumn("adv_col", flag_above_keep_null("lifeExp", 50))


YEAR_POP_CORRELATION_SQL = """
SELECT CASE WHEN isnan(c) THEN NULL ELSE c END AS corr
FROM (SELECT corr(CAST(pop AS DOUBLE), CAST(year AS DOUBLE)) AS c FROM country_stats)
"""


def year_pop_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of population and year over rows where both are known."""
    return correlation(_panel(spark, base_dir), "pop", "year")


YEAR_POP_CORRELATION_NULL_ZERO_SQL = """
SELECT CASE WHEN isnan(c) THEN NULL ELSE c END AS corr
FROM (SELECT corr(CAST(coalesce(pop, 0) AS DOUBLE), CAST(coalesce(year, 0) AS DOUBLE)) AS c
      FROM country_stats)
"""


def year_pop_correlation_null_zero(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of population and year reading a missing value as zero."""
    return correlation(_panel(spark, base_dir), "pop", "year", nulls_as_zero=True)


LIFE_EXP_ROUNDED_MEAN_SQL = """
SELECT round_even(avg(lifeExp), 1) AS life_exp_mean FROM country_stats
"""


def life_exp_rounded_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean life expectancy rounded half-to-even to one decimal place."""
    return rounded_mean(_panel(spark, base_dir), "lifeExp", 1, "life_exp_mean")


COUNTRY_GLOBAL_MEANS_SQL = """
SELECT avg(year) AS avg_year, avg(pop) AS avg_pop, avg(lifeExp) AS avg_lifeExp,
       avg(gdpPercap) AS avg_gdpPercap
FROM country_stats
"""


def country_global_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of every numeric column with no grouping."""
    return means(_panel(spark, base_dir), ["year", "pop", "lifeExp", "gdpPercap"])


COUNTRY_REPLACE_SQL = """
SELECT country, replace(country, 'a', 'L') AS country_replaced FROM country_stats
"""


def country_replace_udf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every lower-case 'a' in country names replaced by 'L', through a Python UDF."""
    replace = replace_literal_udf("a", "L")
    panel = _panel(spark, base_dir)
    return panel.select("country", replace(F.col("country")).alias("country_replaced"))


def country_replace_native(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same literal replacement with a built-in function, inside the JVM."""
    panel = _panel(spark, base_dir)
    return panel.select("country", replace_literal("country", "a", "L").alias("country_replaced"))


COUNTRY_REPLACE_REGEX_SQL = """
SELECT *, regexp_replace(country, '[aA]', 'L', 'g') AS country_replaced_regex FROM country_stats
"""


def country_replace_regex(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every 'a' or 'A' in country names replaced by 'L', keeping all columns."""
    panel = _panel(spark, base_dir)
    return panel.withColumn("country_replaced_regex", replace_pattern("country", "[aA]", "L"))


INGEST_COUNTRY_STATS_SQL = "SELECT DISTINCT * FROM country_stats"


def ingest_country_stats(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the panel with exact repeated rows removed and nothing else changed."""
    clean = drop_exact_repeats(_panel(spark, base_dir))
    return write_table(clean, out_dir or output_dir(spark, "ingest_country_stats"))


_LAG_ORDER = "year NULLS FIRST, lifeExp NULLS FIRST, continent NULLS FIRST, pop NULLS FIRST, gdpPercap NULLS FIRST"
_DIFFS_SQL = f"""
SELECT country, year,
       lifeExp - lag(lifeExp) OVER (PARTITION BY country ORDER BY {_LAG_ORDER}) AS lifeExp_diff
FROM country_stats
"""

LARGEST_LIFE_EXP_INCREASE_SQL = _DIFFS_SQL + "ORDER BY lifeExp_diff DESC NULLS LAST\n"


def _diffs(spark: SparkSession, base_dir: str) -> DataFrame:
    changed = previous_row_change(_panel(spark, base_dir), "country", "year", "lifeExp", "lifeExp_diff")
    return changed.select("country", "year", "lifeExp_diff")


def largest_life_exp_increase(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change in life expectancy from each country's previous row, largest first."""
    return ordered_by(_diffs(spark, base_dir), [F.desc_nulls_last("lifeExp_diff")], ["country", "year"])


LIFE_EXP_INCREASE_TOP_COUNTRY_SQL = f"""
SELECT * FROM ({_DIFFS_SQL}) d WHERE lifeExp_diff IS NOT NULL AND NOT isnan(lifeExp_diff)
ORDER BY lifeExp_diff DESC, country ASC, year ASC NULLS FIRST LIMIT 1
"""


def life_exp_increase_top_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """The country and period with the largest rise from its previous row."""
    diffs = _diffs(spark, base_dir).where(F.col("lifeExp_diff").isNotNull() & ~F.isnan("lifeExp_diff"))
    order = [F.desc("lifeExp_diff"), F.asc("country"), F.asc_nulls_first("year")]
    return diffs.orderBy(*order).limit(1)


LARGEST_INCREASE_PER_COUNTRY_SQL = f"""
SELECT country, year, lifeExp_diff AS max_diff FROM (
  SELECT *, row_number() OVER (PARTITION BY country
                               ORDER BY lifeExp_diff DESC, year ASC NULLS FIRST) AS rn
  FROM ({_DIFFS_SQL}) d WHERE lifeExp_diff IS NOT NULL AND NOT isnan(lifeExp_diff)) r
WHERE rn = 1
"""


def largest_increase_per_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per country, its largest rise between consecutive rows and the period of it."""
    return largest_change_per_entity(_diffs(spark, base_dir), "country", "year", "lifeExp_diff", "max_diff")


LIFE_EXP_CHANGE_EXACT_STEP_SQL = """
SELECT r.country, r.year, r.lifeExp, p.lifeExp AS prev_lifeExp, r.lifeExp - p.lifeExp AS lifeExp_diff
FROM country_stats r LEFT JOIN country_stats p ON r.country = p.country AND p.year = r.year - 5
"""


def life_exp_change_exact_step(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change in life expectancy against exactly five years earlier; gaps give NULL."""
    panel = _panel(spark, base_dir).select("country", "year", "lifeExp")
    changed = exact_step_change(panel, "country", "year", "lifeExp", 5, "prev_lifeExp", "lifeExp_diff")
    return changed.select("country", "year", "lifeExp", "prev_lifeExp", "lifeExp_diff")


def _rows_sql(rows: int, where: str) -> str:
    order = "year NULLS FIRST, pop NULLS FIRST, continent NULLS FIRST, lifeExp NULLS FIRST, gdpPercap NULLS FIRST"
    return f"""
SELECT country, year, pop,
       avg(pop) OVER (PARTITION BY country ORDER BY {order}
                      ROWS BETWEEN {rows} PRECEDING AND CURRENT ROW) AS pop_moving_avg
FROM country_stats {where}
ORDER BY year NULLS FIRST
"""


def _span_sql(span: int, where: str) -> str:
    return f"""
SELECT country, year, pop,
       avg(pop) OVER (PARTITION BY country ORDER BY year NULLS FIRST
                      RANGE BETWEEN {span} PRECEDING AND CURRENT ROW) AS pop_moving_avg
FROM country_stats {where}
ORDER BY year NULLS FIRST
"""


_FOCUS = f"WHERE country = '{FOCUS_COUNTRY}'"
POP_MOVING_AVG_ROWS_SQL = _rows_sql(4, _FOCUS)
POP_MOVING_AVG_ROWS5_SQL = _rows_sql(5, _FOCUS)
POP_MOVING_AVG_ROWS_ALL_SQL = _rows_sql(4, "")
POP_MOVING_AVG_YEARS_SQL = _span_sql(20, _FOCUS)
POP_MOVING_AVG_YEARS25_SQL = _span_sql(25, _FOCUS)
POP_MOVING_AVG_YEARS_ALL_SQL = _span_sql(20, "")


def _moving(panel: DataFrame, rows: int | None = None, span: int | None = None) -> DataFrame:
    if rows is not None:
        avg = moving_average_rows(panel, "country", "year", "pop", rows, "pop_moving_avg")
    else:
        avg = moving_average_span(panel, "country", "year", "pop", span, "pop_moving_avg")
    return avg.select("country", "year", "pop", "pop_moving_avg")


def _by_year(df: DataFrame) -> DataFrame:
    return ordered_by(df, [F.asc_nulls_first("year")], ["country", "pop"])


def _focus(spark: SparkSession, base_dir: str, country: str) -> DataFrame:
    return _panel(spark, base_dir).where(F.col("country") == country)


def pop_moving_avg_rows(spark: SparkSession, base_dir: str, country: str = FOCUS_COUNTRY) -> DataFrame:
    """Trailing mean population over the current and 4 previous rows, for one country."""
    return _by_year(_moving(_focus(spark, base_dir, country), rows=4))


def pop_moving_avg_rows5(spark: SparkSession, base_dir: str, country: str = FOCUS_COUNTRY) -> DataFrame:
    """Trailing mean population over the current and 5 previous rows, for one country."""
    return _by_year(_moving(_focus(spark, base_dir, country), rows=5))


def pop_moving_avg_years(spark: SparkSession, base_dir: str, country: str = FOCUS_COUNTRY) -> DataFrame:
    """Trailing mean population over the last 20 years by value, for one country."""
    return _by_year(_moving(_focus(spark, base_dir, country), span=20))


def pop_moving_avg_years25(spark: SparkSession, base_dir: str, country: str = FOCUS_COUNTRY) -> DataFrame:
    """Trailing mean population over the last 25 years by value, for one country."""
    return _by_year(_moving(_focus(spark, base_dir, country), span=25))


def pop_moving_avg_rows_all(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the 4-row trailing mean population of every country; return it by year."""
    result = _moving(_panel(spark, base_dir), rows=4)
    stored = write_table(result, out_dir or output_dir(spark, "pop_moving_avg_rows_all"))
    return _by_year(stored)


def pop_moving_avg_years_all(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the 20-year trailing mean population of every country; return it by year."""
    result = _moving(_panel(spark, base_dir), span=20)
    stored = write_table(result, out_dir or output_dir(spark, "pop_moving_avg_years_all"))
    return _by_year(stored)


LIFE_EXP_TREND_FIT_SQL = """
WITH points AS (
  SELECT country, CASE WHEN isfinite(lifeExp) AND year IS NOT NULL THEN lifeExp END AS y,
         CASE WHEN isfinite(lifeExp) THEN year - 1952 END AS x
  FROM country_stats)
SELECT country, count(y) AS n_points,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS level_1952,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN regr_r2(y, x) END AS r2
FROM points GROUP BY country
"""


def _finite(measure: str) -> Column:
    """The measure as a double, with NaN and infinite values as NULL."""
    value = F.col(measure).cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def life_exp_trend_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per country, the least-squares line of life expectancy over the years.

    ``slope`` is the rise per year, ``level_1952`` the line's value in 1952 and ``r2`` the share
    of variance it explains. They are NULL where the points do not determine them.
    """
    years = F.col("year") - 1952
    known = F.col("y").isNotNull() & F.col("x").isNotNull()
    points = _panel(spark, base_dir).select("country", _finite("lifeExp").alias("y"), years.alias("x"))
    points = points.select("country", F.when(known, F.col("y")).alias("y"), F.when(known, F.col("x")).alias("x"))
    has_line, has_spread = F.min("x") < F.max("x"), F.min("y") < F.max("y")
    return points.groupBy("country").agg(
        F.count("y").alias("n_points"),
        F.when(has_line, F.regr_slope("y", "x")).alias("slope"),
        F.when(has_line, F.regr_intercept("y", "x")).alias("level_1952"),
        F.when(has_line & has_spread, F.least(F.regr_r2("y", "x"), F.lit(1.0))).alias("r2"),
    )


PERIODS = range(1952, 2008, 5)
MEASURES = ["pop", "lifeExp", "gdpPercap"]


def complete_country_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every country in every five-year period, with gaps filled between known values.

    Countries are compared without surrounding spaces. A known value is the mean of the
    different finite ones of that year; a missing one lies on the line between its known
    neighbours and stays NULL at the ends. ``n_filled`` counts the filled measures of a row.
    Rows are reduced to one per country and year before the windows, so repeats cost nothing.
    """
    dated = F.col("year").isNotNull()
    rows = _panel(spark, base_dir).select(
        F.trim("country").alias("country"),
        "continent",
        "year",
        *(F.when(dated, _finite(name)).alias(name) for name in MEASURES),
    )
    periods = F.explode(F.array(*(F.lit(year) for year in PERIODS)))
    grid = rows.select("country").distinct().select("country", periods.alias("year"))
    yearly = (
        rows.unionByName(grid, allowMissingColumns=True)
        .groupBy("country", "year")
        .agg(F.min("continent").alias("continent"), *(F.expr(f"avg(DISTINCT {m}) AS {m}") for m in MEASURES))
    )
    country = Window.partitionBy("country")
    until = country.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    since = country.orderBy("year").rowsBetween(Window.currentRow, Window.unboundedFollowing)

    def point(name: str) -> Column:
        return F.when(F.col(name).isNotNull(), F.struct(F.col("year").cast("double").alias("x"), F.col(name).alias("y")))

    def filled(name: str) -> Column:
        a, b = F.last(point(name), True).over(until), F.first(point(name), True).over(since)
        line = a["y"] + (b["y"] - a["y"]) * F.try_divide(F.col("year") - a["x"], b["x"] - a["x"])
        return F.coalesce(F.col(name), line)

    complete = yearly.select(
        "country",
        F.min("continent").over(country).alias("continent"),
        "year",
        *(filled(name).alias(name) for name in MEASURES),
        *(F.col(name).isNull().alias(f"{name}_gap") for name in MEASURES),
    )
    n_filled = sum((F.col(f"{m}_gap") & F.col(m).isNotNull()).cast("int") for m in MEASURES)
    return complete.where(F.col("year").isin(list(PERIODS))).select(
        "country", "continent", "year", *MEASURES, n_filled.alias("n_filled")
    )


BREAK_PENALTY = 25.0
"""By how much another stretch must lower the squared errors."""

MIN_STRETCH = 3


def trend_breaks(years: Sequence[int], values: Sequence[float]) -> list[tuple[int, float, float]]:
    """Where a series leaves its line: first year of each new stretch, slope before, slope after.

    Dynamic programming over the ends of stretches finds the split into lines with the smallest sum of
    squared errors and penalties.
    """
    x, y = np.array(years, float), np.array(values, float)
    x, y = x - x.mean(), y - y.mean()
    sums = np.cumsum([np.ones_like(x), x, y, x * x, x * y, y * y], axis=1)
    sums = np.concatenate([np.zeros((6, 1)), sums], axis=1)

    def line(start: np.ndarray | int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Slope and squared error of the line through points ``start`` to ``end``."""
        n, sx, sy, sxx, sxy, syy = sums[:, end, None] - sums[:, np.atleast_1d(start)]
        slope = (sxy - sx * sy / n) / (sxx - sx * sx / n)
        return slope, syy - sy * sy / n - slope * (sxy - sx * sy / n)

    best, begins = np.full(len(x) + 1, np.inf), [0] * (len(x) + 1)
    best[0] = -BREAK_PENALTY
    for end in range(MIN_STRETCH, len(x) + 1):
        starts = np.arange(end - MIN_STRETCH + 1)
        total = best[starts] + line(starts, end)[1] + BREAK_PENALTY
        begins[end] = int(total.argmin())
        best[end] = total.min()
    ends = [len(x)]
    while begins[ends[-1]]:
        ends.append(begins[ends[-1]])
    bounds = [0, *reversed(ends)]
    slopes = [float(line(a, b)[0][0]) for a, b in pairwise(bounds)]
    return [(years[at], *pair) for at, pair in zip(bounds[1:-1], pairwise(slopes), strict=True)]


def life_exp_breaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Years in which a country's life expectancy left its trend, as after a war or an epidemic.

    A country's points are the means of the different finite values of each year. They are split into
    stretches of three points or more, each with its own line.
    """
    points = (
        _panel(spark, base_dir)
        .select(F.trim("country").alias("country"), "year", _finite("lifeExp").alias("value"))
        .where(F.col("year").isNotNull() & F.col("value").isNotNull())
        .groupBy("country", "year")
        .agg(F.expr("avg(DISTINCT value) AS value"))
        .groupBy("country")
        .agg(F.sort_array(F.collect_list(F.struct("year", "value"))).alias("points"))
        .where(F.size("points") >= 2 * MIN_STRETCH)
        .select("country", F.col("points.year").alias("years"), F.col("points.value").alias("values"))
    )

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (country, *found)
                for country, years, values in batch.itertuples(index=False)
                for found in trend_breaks(years, values)
            ]
            yield pd.DataFrame(rows, columns=["country", "break_year", "slope_before", "slope_after"])

    return points.mapInPandas(find, "country string, break_year int, slope_before double, slope_after double")


INCOME_MOBILITY_SQL = """
WITH incomes AS (
  SELECT trim(country, ' ') AS country, year, max(gdpPercap) AS income FROM country_stats
  WHERE year IS NOT NULL AND isfinite(gdpPercap) GROUP BY ALL),
placed AS (
  SELECT country, year, CAST(ceil(5 * row_number() OVER (PARTITION BY year ORDER BY income, country)
                                  / count(*) OVER (PARTITION BY year)) AS INTEGER) AS fifth
  FROM incomes)
SELECT a.year, a.fifth, b.fifth AS next_fifth, count(*) AS n_countries
FROM placed a JOIN placed b ON b.country = a.country AND b.year = a.year + 5 GROUP BY ALL
"""


def income_mobility(spark: SparkSession, base_dir: str, blocks: int | None = None) -> DataFrame:
    """How many countries moved from each fifth of incomes to each other one within five years.

    A country's income is its largest known GDP per person of the year. Countries are ranked in blocks,
    since a year holds a good part of all rows.
    """
    incomes = (
        _panel(spark, base_dir)
        .select(F.trim("country").alias("country"), "year", _finite("gdpPercap").alias("income"))
        .where(F.col("year").isNotNull() & F.col("income").isNotNull())
        .groupBy("country", "year")
        .agg(F.max("income").alias("income"))
        .select("country", "year", F.struct("income", "country").alias("order"))
    )
    blocked = in_blocks(incomes, "year", "order", blocks)
    ranked = with_earlier(blocked, "year", "order", {"poorer": ("sum", F.lit(1).cast("long"))})
    sizes = incomes.groupBy("year").agg(F.count(F.lit(1)).alias("n"))
    fifth = F.expr("int((5 * (coalesce(poorer, 0) + 1) + n - 1) div n)")
    placed = join_bounded(ranked, sizes, "year").select("country", "year", fifth.alias("fifth"))
    later = placed.select("country", (F.col("year") - 5).alias("year"), F.col("fifth").alias("next_fifth"))
    return placed.join(later, ["country", "year"]).groupBy("year", "fifth", "next_fifth").agg(
        F.count(F.lit(1)).alias("n_countries")
    )
