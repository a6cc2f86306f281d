"""Chart tables: the data behind the daily line chart, state maps and score scatters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancekit.functions.scalar import gap_pct, parse_date, percent, region_key

EXCLUDED_DAYS = ["2018-12-31"]


def daily_series(day_rates: DataFrame, excluded: list[str] | None = None) -> DataFrame:
    """Daily rates as percent, typed as DATE, known bad days removed, in date order."""
    excluded = EXCLUDED_DAYS if excluded is None else excluded
    d = day_rates.select(parse_date("date").alias("date"), "Positive", "Negative")
    if excluded:
        d = d.filter(~F.col("date").isin(*[F.to_date(F.lit(x)) for x in excluded]))
    return d.select(
        "date", percent("Positive").alias("positive_pct"), percent("Negative").alias("negative_pct")
    ).orderBy("date")


def state_map_table(state_rates: DataFrame, regions: DataFrame) -> DataFrame:
    """Right outer join of state percentages onto every map vertex.

    Regions without a rate row keep NULL percentages; states with rates but no
    shape drop out. The rate side has at most one row per state name (51
    rows), a proven bound, so it is broadcast against the vertex table.
    """
    r = state_rates.select(
        region_key("state").alias("region"),
        percent("Positive").alias("positive_pct"),
        percent("Negative").alias("negative_pct"),
    )
    v = regions.select("region", "subregion", "long", "lat", "shape_group", "vertex_order")
    return F.broadcast(r).join(v, "region", "right").select(
        "region", "subregion", "long", "lat", "shape_group", "vertex_order", "positive_pct", "negative_pct")


def state_gap(map_table: DataFrame) -> DataFrame:
    """Negative minus positive percent per region; NULL where the region has no data."""
    per_region = map_table.groupBy("region").agg(
        F.first("positive_pct", ignorenulls=True).alias("p"), F.first("negative_pct", ignorenulls=True).alias("n"))
    return per_region.select("region", ((F.col("n") - F.col("p"))).alias("gap_pct"))


def state_gap_from_rates(state_rates: DataFrame, regions: DataFrame) -> DataFrame:
    """The same gap, computed on one row per region instead of per vertex."""
    r = state_rates.select(region_key("state").alias("region"),
                           gap_pct("Positive", "Negative").alias("gap_pct"))
    names = regions.select("region").distinct()
    return r.join(names, "region", "right").select("region", "gap_pct")


def score_series(submission_score_rates: DataFrame, comment_score_rates: DataFrame) -> DataFrame:
    """Percent positive and negative against thread score and against comment score."""
    a = submission_score_rates.select(
        F.lit("submission").alias("kind"), F.col("submission_score").alias("score"),
        percent("Positive").alias("positive_pct"), percent("Negative").alias("negative_pct"))
    b = comment_score_rates.select(
        F.lit("comment").alias("kind"), F.col("comment_score").alias("score"),
        percent("Positive").alias("positive_pct"), percent("Negative").alias("negative_pct"))
    return a.unionByName(b)
