"""Year-over-year quality class transitions of monitoring stations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquagrade.functions.parsing import null_if_missing
from aquagrade.water import LABEL

# Two-digit years at or above this value map to the 1900s, following POSIX.
CENTURY_PIVOT = 69


def station_code_sql(code: str = "stn_code") -> str:
    """Build SQL that trims a station code and strips the `.0` added by spreadsheets. Missing codes become null."""
    return rf"regexp_replace({null_if_missing(f'trim({code})')}, r'(?<=\d)\.0\z', '')"


def full_year_sql(year: str = "sample_year") -> str:
    """Build SQL that normalises a year to four digits. Values outside 0-99 and 1000-9999 become null."""
    expanded_year = f"{year} + IF({year} < {CENTURY_PIVOT}, 2000, 1900)"
    return f"CASE WHEN {year} BETWEEN 0 AND 99 THEN {expanded_year} WHEN {year} BETWEEN 1000 AND 9999 THEN {year} END"


def count_class_transitions(df: DataFrame) -> DataFrame:
    """Count stations per year and class transition, with their `share` of the previous year's class.

    A station's yearly class is that of its worst sample. Samples missing a station or year are excluded, as are
    stations that did not report in both years. Partial aggregation before the shuffle avoids skew from large stations.
    """
    valid_df = df.selectExpr(
        f"{station_code_sql()} AS station", f"{full_year_sql()} AS sample_year", LABEL
    ).dropna()
    yearly_df = valid_df.groupBy("station", "sample_year").agg(
        F.min(LABEL).alias("to_quality")
    )
    prior_year_window = "PARTITION BY station ORDER BY sample_year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    transitions_df = yearly_df.selectExpr(
        "sample_year",
        f"min(to_quality) OVER ({prior_year_window}) AS from_quality",
        "to_quality",
    )
    counts_df = (
        transitions_df.dropna()
        .groupBy(*transitions_df.columns)
        .agg(F.expr("count(*) AS n_stations"))
    )
    return counts_df.selectExpr(
        "*",
        "n_stations / sum(n_stations) OVER (PARTITION BY sample_year, from_quality) AS share",
    )
