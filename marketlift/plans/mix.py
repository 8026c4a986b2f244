"""Marketing mix model: how much of a product's weekly sales comes from ads on each platform.

Ad spend works on in later weeks, so each week's spend is carried over with a share that
shrinks by a constant factor. A ridge regression with effects per unit of spend that cannot
be negative explains sales by carried spend, promotions, empty shelves and the season.
Products differ in size, so only the changes within a product count. The executors add up
products of columns; the driver solves equations whose size depends on the number of
platforms alone.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlift.functions.calendar import iso_week_start
from marketlift.functions.parse import exact_sum
from marketlift.plans.analysis import pos_once
from marketlift.plans.models import Models

# Share of an ad's effect left after each week, of which the best fitting is taken, and for how many weeks.
CARRY_OVERS = (0.0, 0.3, 0.5, 0.7, 0.85)
WEEKS = 12
# Platforms outside the taxonomy are taken together.
OTHER = "other"
CONTROLS = ("promo_share", "out_of_stock_share", "sin1", "cos1", "sin2", "cos2")
PENALTY = 1e-4


@dataclass(frozen=True)
class MixModel:
    """Effects on weekly sales: per unit of carried spend by platform, and of the other influences."""

    carry_over: float
    effects: dict[str, float]
    controls: dict[str, float]
    explained: float


def _spend_column(carry_over: int, platform: int) -> str:
    return f"spend_{carry_over}_{platform}"


def carried_spend(spend: DataFrame, platforms: Sequence[str]) -> DataFrame:
    """Per product and week the spend of this and earlier weeks, for each platform and carry-over.

    `spend` has product_id, week_start_date (a Monday), platform and spend.
    """
    later = spend.select("product_id", "platform", "spend", F.explode(F.sequence(F.lit(0), F.lit(WEEKS - 1))).alias("lag"), "week_start_date")
    place = F.array_position(F.array(*map(F.lit, platforms)), F.col("platform")) - 1
    rows = later.select("product_id", F.date_add("week_start_date", F.col("lag") * 7).alias("week_start_date"), place.alias("place"),
                        *[(F.col("spend") * F.pow(F.lit(c), F.col("lag"))).alias(f"left{k}") for k, c in enumerate(CARRY_OVERS)])
    return rows.groupBy("product_id", "week_start_date").agg(*[
        F.sum(F.when(F.col("place") == p, F.col(f"left{k}")).otherwise(0.0)).alias(_spend_column(k, p))
        for k in range(len(CARRY_OVERS)) for p in range(len(platforms))])


def panel(sales: DataFrame, spend: DataFrame, platforms: Sequence[str]) -> DataFrame:
    """One row per product and week with sales, their influences and carried spend.

    `sales` has product_id, week_start_date, sales, promo_share and out_of_stock_share. Weeks without ads count as 0.
    """
    year = F.dayofyear("week_start_date") * F.lit(2 * pi / 365.25)
    season = {"sin1": F.sin(year), "cos1": F.cos(year), "sin2": F.sin(2 * year), "cos2": F.cos(2 * year)}
    joined = sales.withColumns(season).join(carried_spend(spend, platforms), ["product_id", "week_start_date"], "left")
    return joined.na.fill(0.0)


def _products_of_columns(rows: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """The sums of products of every two columns. Each task sends one square table, whatever its number of rows."""
    size = len(columns)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            x = np.column_stack([batch.column(k).to_numpy(zero_copy_only=False) for k in range(size)])
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["place", "value"])

    sums = rows.select(*[F.col(c).cast("double") for c in columns]).mapInArrow(add_up, "place long, value double")
    out = np.zeros(size * size)
    for place, value in sums.groupBy("place").agg(F.sum("value")).collect():
        out[place] = value
    return out.reshape(size, size)


def _solve(a: np.ndarray, b: np.ndarray, bounded: int) -> np.ndarray:
    """The ridge solution of a x = b whose first `bounded` values are not negative, by coordinate descent."""
    x, scale = np.zeros(len(b)), np.diag(a) * (1 + PENALTY)
    for _ in range(20_000):
        largest = 0.0
        for k in np.flatnonzero(scale > 1e-12):
            value = x[k] + (b[k] - a[k] @ x - PENALTY * a[k, k] * x[k]) / scale[k]
            value = max(value, 0.0) if k < bounded else value
            largest = max(largest, abs(value - x[k]) * scale[k] ** 0.5)
            x[k] = value
        if largest < 1e-10:
            break
    return x


def fit(rows: DataFrame, platforms: Sequence[str]) -> tuple[MixModel, DataFrame]:
    """The model for a panel, and the sums of all its columns per product."""
    spend = [_spend_column(k, p) for k in range(len(CARRY_OVERS)) for p in range(len(platforms))]
    columns = ["sales", *CONTROLS, *spend]
    by_product = rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("weeks"), *[F.sum(c).alias(c) for c in columns])
    means = by_product.select(*[(F.col(c) / F.sqrt("weeks")).alias(c) for c in columns])
    # Sums of squares around each product's mean.
    within = _products_of_columns(rows, columns) - _products_of_columns(means, columns)
    norm = np.sqrt(np.maximum(np.diag(within), 1e-300))
    usable = np.diag(within) > 1e-9 * max(1.0, within[0, 0] * 1e-12)
    scaled = np.where(np.outer(usable, usable), within / np.outer(norm, norm), 0.0)
    best = None
    for k, carry_over in enumerate(CARRY_OVERS):
        chosen = [columns.index(_spend_column(k, p)) for p in range(len(platforms))] + list(range(1, len(CONTROLS) + 1))
        a, b = scaled[np.ix_(chosen, chosen)], scaled[chosen, 0]
        x = _solve(a, b, len(platforms))
        explained = float(2 * b @ x - x @ a @ x)
        if best is None or explained > best.explained + 1e-9:
            effect = np.where(usable[chosen], x * norm[0] / norm[chosen], 0.0).tolist()
            best = MixModel(carry_over, dict(zip(platforms, effect)), dict(zip(CONTROLS, effect[len(platforms):])), explained)
    return best, by_product


def marketing_mix_model(m: Models) -> DataFrame:
    """Weekly sales of each product that come from ads, by platform.

    Columns: product_id, platform, weeks (with sales), weekly_sales and weekly_sales_from_ads (means),
    share_of_sales, sales_per_spend (the effect of one unit of spend over all weeks it works in),
    carry_over (what is left of an effect after a week) and explained (share of the changes
    within products that the model accounts for). Effects are the same for all products.
    Each sale counts once; returns, and rows without product, week or sales, are left out.
    """
    known = m.stg_taxonomy_lookup.where("taxonomy_type = 'platform'").select("canonical_value").distinct()
    platforms = sorted(r[0] for r in known.collect() if r[0] != OTHER) + [OTHER]
    platform = F.when(F.col("platform").isin(platforms), F.col("platform")).otherwise(OTHER)
    spend = m.fct_marketing_performance.where(
        "is_standard_attribution_window = 1 and dq_null_spend = 0 and product_id is not null and activity_date is not null"
    ).groupBy("product_id", iso_week_start(F.col("activity_date")).alias("week_start_date"), platform.alias("platform")).agg(
        exact_sum("spend").alias("spend"))
    sales = pos_once(m).where(
        "is_return_adjustment = 0 and product_id is not null and week_start_date is not null and gross_sales is not null"
    ).groupBy("product_id", "week_start_date").agg(
        exact_sum("gross_sales").alias("sales"), F.avg(F.col("is_confirmed_promo_week").cast("double")).alias("promo_share"),
        F.avg(F.col("is_oos").cast("double")).alias("out_of_stock_share"))
    rows = panel(sales, spend, platforms)
    if m.store is not None:
        rows = m.store.write("mix_panel", rows)
    model, sums = fit(rows, platforms)
    k = CARRY_OVERS.index(model.carry_over)
    reach = sum(model.carry_over ** lag for lag in range(WEEKS))
    each = F.explode(F.array(*[F.struct(
        F.lit(name).alias("platform"), (F.lit(model.effects[name]) * F.col(_spend_column(k, p))).alias("from_ads"),
        F.lit(model.effects[name] * reach).alias("sales_per_spend")) for p, name in enumerate(platforms)])).alias("ads")
    return sums.select("product_id", "weeks", "sales", each).select(
        "product_id", "ads.platform", "weeks", (F.col("sales") / F.col("weeks")).alias("weekly_sales"),
        (F.col("ads.from_ads") / F.col("weeks")).alias("weekly_sales_from_ads"),
        F.when(F.col("sales") > 0, F.col("ads.from_ads") / F.col("sales")).alias("share_of_sales"),
        "ads.sales_per_spend", F.lit(model.carry_over).alias("carry_over"), F.lit(model.explained).alias("explained"))
