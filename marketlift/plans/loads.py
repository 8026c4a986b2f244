"""What each daily load of a source looks like beside the loads before it."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlift.functions.calendar import utc_day
from marketlift.functions.parse import parse_date, parse_double
from marketlift.operators.ranks import summarise
from marketlift.plans.models import Models

# Source table: its date column and the columns that hold numbers.
LOADED_NUMBERS = {
    "marketing_performance_raw": ("activity_date", [
        "spend", "impressions", "reach", "clicks", "link_clicks", "video_views", "engagements", "conversions",
        "revenue_attributed"]),
    "retail_pos_weekly_raw": ("week_start_date", [
        "units_sold", "gross_sales", "inventory_units", "regular_price", "promo_price"]),
}
# The share of its rows by which a load's summary may misplace a value.
RANK_ERROR = 0.005


def usual_ranges(points: pd.DataFrame) -> pd.DataFrame:
    """For one column: how many values all earlier loads hold, and their 5% and 95% points, per load."""
    points = points.sort_values("value", kind="stable", ignore_index=True)
    value, weight = points["value"].to_numpy(), points["weight"].to_numpy()
    earlier = np.zeros(len(points), dtype=np.int64)
    found = []
    for day, places in sorted(points.groupby("load_date").indices.items()):
        reached = earlier.cumsum()
        n = int(reached[-1])
        # Whole numbers: the 5% point is the value at rank n / 20, rounded up.
        low, high = (value[np.searchsorted(reached, -(-n * k // 20))] if n else None for k in (1, 19))
        found.append((points["column_name"].iat[0], day, n, low, high))
        earlier[places] = weight[places]
    return pd.DataFrame(found, columns=["column_name", "load_date", "earlier_values", "usual_low", "usual_high"])


def load_drift(rows: DataFrame, date_column: str, numbers: list[str]) -> DataFrame:
    """One row per load day and number column: freshness, missing values and values outside the usual range.

    A load's values are counted, then summed up in some hundred points. The usual range of a later load comes from
    the points of all loads before it, so it never changes afterwards, and the last step reads a few hundred points a
    load however large the loads are. Rows without a load time belong to no load and are left out.
    """
    typed = rows.select(utc_day(F.col("_loaded_at")).alias("load_date"), parse_date(date_column).alias("newest_date"),
                        *[parse_double(c).alias(c) for c in numbers]).where("load_date is not null")
    load = ["column_name", "load_date"]
    counts = typed.unpivot(["load_date", "newest_date"], numbers, "column_name", "value").groupBy(*load, "value").agg(
        F.count(F.lit(1)).alias("weight"), F.max("newest_date").alias("newest_date"))
    points = summarise(counts.where("value is not null").select(*load, "value", "weight"), load, RANK_ERROR)
    # A load without any value still has a range to show.
    every_load = counts.select(*load).distinct().withColumns({"value": F.lit(0.0), "weight": F.lit(0).cast("long")})
    ranges = points.unionByName(every_load).groupBy("column_name").applyInPandas(
        usual_ranges, "column_name string, load_date date, earlier_values long, usual_low double, usual_high double")

    def rows_where(condition: str):
        """Rows that meet the condition; NULL where there is no earlier value to compare with."""
        return F.when(F.col("earlier_values") > 0, F.sum(F.when(F.expr(condition), F.col("weight")).otherwise(0)))

    usual = ["earlier_values", "usual_low", "usual_high"]
    found = counts.join(ranges, load).groupBy(*load, *usual).agg(
        F.sum("weight").alias("rows"), F.max("newest_date").alias("newest_date"),
        F.sum(F.when(F.col("value").isNull(), F.col("weight")).otherwise(0)).alias("missing_rows"),
        rows_where("value < usual_low").alias("low_rows"), rows_where("value > usual_high").alias("high_rows"))
    previous = F.lag("load_date").over(Window.partitionBy("column_name").orderBy("load_date"))
    return found.select("load_date", "column_name", "rows", F.datediff("load_date", previous).alias("days_since_load"),
                        "newest_date", "missing_rows", *usual, "low_rows", "high_rows")


def report_load_drift(m: Models) -> DataFrame:
    """Every daily load of ad performance and point of sale beside the loads before it; see `load_drift`."""
    parts = [load_drift(m.raw[table], day, numbers).select(F.lit(table).alias("source_table"), "*")
             for table, (day, numbers) in LOADED_NUMBERS.items()]
    return reduce(DataFrame.unionByName, parts)
