"""Helpers for taxonomy stewards and analysts, learned with Spark ML or by similarity.

- ``score_pending_suggestions``: a logistic model trained on reviewed machine
  suggestions scores pending ones by their chance of approval.
- ``suggest_mappings``: proposes a canonical value for each unmapped raw value
  from the most similar mapped raw value of the same type, by character bigrams.
- ``forecast_units``: a regression on each series' recent history, trained on
  weeks outside any campaign flight, forecasts weekly units for campaign weeks.
  Where history is short, averages stand in for the weeks that are missing.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlift.functions.text import alnum_lower
from marketlift.operators.intervals import interval_join
from marketlift.plans.analysis import pos_once, unmapped_taxonomy_values
from marketlift.plans.models import Models


# -- suggestion review --------------------------------------------------------------------
def suggestion_features(m: Models) -> DataFrame:
    s = m.stg_ai_taxonomy_suggestions
    keys = ["suggested_taxonomy_type", "raw_value"]
    per_value = s.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__value_rows"),
        F.countDistinct("suggested_canonical_value").alias("proposals"),
    )
    per_answer = s.groupBy(*keys, "suggested_canonical_value").agg(F.count(F.lit(1)).alias("__answer_rows"))
    canon_known = m.stg_taxonomy_lookup.select(
        F.col("taxonomy_type").alias("suggested_taxonomy_type"),
        F.col("canonical_value").alias("suggested_canonical_value"),
        F.lit(1.0).alias("canonical_known"),
    ).distinct()
    raw_mapped = m.stg_taxonomy_lookup.select(
        F.col("taxonomy_type").alias("suggested_taxonomy_type"), "raw_value",
        F.lit(1.0).alias("already_mapped"),
    ).distinct()
    f = (
        s.join(per_value, keys, "left")
        .join(per_answer, [*keys, "suggested_canonical_value"], "left")
        .join(canon_known, ["suggested_taxonomy_type", "suggested_canonical_value"], "left")
        .join(raw_mapped, keys, "left")
    )
    return f.select(
        "*",
        F.coalesce("model_confidence", F.lit(-1.0)).alias("confidence"),
        F.col("model_confidence").isNull().cast("double").alias("confidence_missing"),
        (F.col("__answer_rows") / F.col("__value_rows")).alias("agreement"),
        F.col("proposals").cast("double").alias("proposal_count"),
        F.coalesce("canonical_known", F.lit(0.0)).alias("canonical_exists"),
        F.coalesce("already_mapped", F.lit(0.0)).alias("raw_mapped"),
        F.coalesce("suggested_taxonomy_type", F.lit("(none)")).alias("type_label"),
    )


def score_pending_suggestions(m: Models) -> DataFrame:
    """Pending suggestions with p_approve, the modelled chance of approval, ranked."""
    f = suggestion_features(m)
    reviewed = f.where((F.col("is_approved") == 1) | (F.col("is_rejected") == 1)).withColumn(
        "label", F.col("is_approved").cast("double")
    )
    pending = f.where(F.col("is_pending_review") == 1)
    numeric = ["confidence", "confidence_missing", "agreement", "proposal_count",
               "canonical_exists", "raw_mapped"]
    indexer = StringIndexer(inputCol="type_label", outputCol="type_index", handleInvalid="keep")
    encoder = OneHotEncoder(inputCol="type_index", outputCol="type_vec", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[*numeric, "type_vec"], outputCol="features")
    labels = [r["label"] for r in reviewed.select("label").distinct().collect()]
    if len(labels) == 2:
        lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.1, maxIter=50)
        model = Pipeline(stages=[indexer, encoder, assembler, lr]).fit(reviewed)
        scored = model.transform(pending).withColumn(
            "p_approve", vector_to_array("probability")[1]
        )
    else:
        # With one class (or none) reviewed, the best estimate is the observed approval rate.
        rate = reviewed.agg(F.avg("label").alias("r")).collect()[0]["r"]
        scored = pending.withColumn("p_approve", F.lit(float(rate) if rate is not None else 0.5))
    order = [F.col("p_approve").desc(), F.col("suggestion_id").asc()]
    return scored.select(
        "suggestion_id", "suggested_taxonomy_type", "raw_value", "suggested_canonical_value",
        "model_confidence", F.round("p_approve", 6).alias("p_approve"),
        F.row_number().over(Window.partitionBy("suggested_taxonomy_type").orderBy(*order)).alias("rank_in_type"),
    )


# -- mapping suggestions -------------------------------------------------------------------
def _bigrams(text: str) -> Column:
    marked = F.concat(F.lit("^"), F.coalesce(alnum_lower(F.col(text)), F.lit("")), F.lit("$"))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(marked) - 1), lambda i: F.substr(marked, i, F.lit(2))))


def suggest_mappings(m: Models) -> DataFrame:
    """For each unmapped (type, raw value): the canonical value of the most similar
    mapped raw value of the same type, with the Jaccard similarity of their
    character bigrams; equally similar ones are told apart by edit distance. Every
    unmapped value has a row; its suggestion is null only if nothing of its type is
    mapped. Similarity 0 means that the two have no bigram in common."""
    unmapped = unmapped_taxonomy_values(m).groupBy("taxonomy_type", "raw_value").agg(
        F.sum("rows").alias("rows")
    ).withColumn("grams", _bigrams("raw_value"))
    mapped = m.stg_taxonomy_lookup.where(F.col("raw_value").isNotNull() & F.col("canonical_value").isNotNull()).select(
        "taxonomy_type", F.col("raw_value").alias("matched"), F.col("canonical_value").alias("canonical"),
        F.when(F.col("lookup_source") == "raw", 0).otherwise(1).alias("src"),
    ).distinct().withColumn("m_grams", _bigrams("matched"))
    shared = F.size(F.array_intersect("grams", "m_grams"))
    distance = 1 - shared / (F.size("grams") + F.size("m_grams") - shared)
    best = unmapped.join(mapped, "taxonomy_type", "left").groupBy("taxonomy_type", "raw_value", "rows").agg(
        F.min(F.when(F.col("matched").isNotNull(), F.struct(
            distance.alias("distance"), F.levenshtein(F.lower("raw_value"), F.lower("matched")).alias("edits"),
            "src", "canonical", "matched"))).alias("w")
    )
    return best.select(
        "taxonomy_type", "raw_value", F.col("w.canonical").alias("suggested_canonical_value"),
        F.col("w.matched").alias("matched_raw_value"),
        F.round(1 - F.col("w.distance"), 4).alias("similarity"), F.col("rows").cast("long"),
    )


# -- unit forecasts -----------------------------------------------------------------------
def unit_series_features(m: Models, lags: int = 4) -> DataFrame:
    """One row per retailer, product and reported week with units of earlier weeks and a
    flag telling whether any campaign for the product ran that week.

    Only weeks with a sales figure and without a campaign count as earlier ones, so what a
    campaign sells never enters the forecast of its own or a later flight.
    """
    rows = pos_once(m, ["units_sold", "is_return_adjustment"]).where(
        F.col("product_id").isNotNull() & F.col("week_start_date").isNotNull()
    )
    sale = F.col("is_return_adjustment") == 0
    series = rows.groupBy("retailer_id", "product_id", "week_start_date").agg(
        F.sum(F.when(sale, F.col("units_sold"))).alias("units"),
        F.max(F.when(sale & F.col("units_sold").isNotNull(), F.col("is_confirmed_promo_week"))).alias("promo")
    )
    flights = m.dim_campaign.where(F.col("product_key_is_resolvable") == 1).select(
        F.col("product_id").alias("__fp"), F.col("start_date").alias("__fs"), F.col("end_date").alias("__fe")
    )
    exposed = interval_join(
        series.select("product_id", "week_start_date").distinct(), flights,
        ["product_id"], ["__fp"], "week_start_date", "__fs", "__fe", "inner", between=m.sales_span,
    ).select("product_id", "week_start_date").distinct().withColumn("in_flight", F.lit(1))
    feats = series.join(exposed, ["product_id", "week_start_date"], "left").withColumn(
        "in_flight", F.coalesce("in_flight", F.lit(0))).withColumn("calm_units", F.when(F.col("in_flight") == 0, F.col("units")))
    earlier = [F.expr(f"lag(calm_units, {k}) IGNORE NULLS OVER (PARTITION BY retailer_id, product_id ORDER BY week_start_date)")
               for k in range(1, 9)]
    feats = feats.withColumn("earlier", F.filter(F.array(*earlier), lambda u: u.isNotNull()))
    total = F.aggregate("earlier", F.lit(0.0), lambda a, u: a + u)
    woy = F.weekofyear("week_start_date") * F.lit(2 * 3.141592653589793 / 52.0)
    return feats.withColumns(
        {f"lag{k}": F.get("earlier", F.lit(k - 1)) for k in range(1, lags + 1)}
        | {"trailing_mean": F.try_divide(total, F.size("earlier")), "season_sin": F.sin(woy), "season_cos": F.cos(woy)}
    ).drop("earlier", "calm_units")


FORECAST_INPUTS = ["lag1", "lag2", "lag3", "lag4", "trailing_mean", "season_sin", "season_cos", "promo"]


def fit_forecaster(train: DataFrame):
    assembler = VectorAssembler(inputCols=FORECAST_INPUTS, outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="units", regParam=0.01, maxIter=100)
    return Pipeline(stages=[assembler, lr]).fit(train)


def fill_short_history(feats: DataFrame) -> DataFrame:
    """Weeks that lack lags, completed: by the mean of the earlier weeks that there are,
    else by the product's mean outside flights, else by that of all products."""
    calm = feats.where(F.col("in_flight") == 0)
    of_product = calm.groupBy("product_id").agg(F.avg("units").alias("__product_mean"))
    of_all = calm.agg(F.avg("units").alias("__mean"))
    filled = feats.join(of_product, "product_id", "left").crossJoin(F.broadcast(of_all)).withColumn(
        "trailing_mean", F.coalesce("trailing_mean", "__product_mean", "__mean"))
    lags = {c: F.coalesce(c, "trailing_mean") for c in FORECAST_INPUTS if c.startswith("lag")}
    return filled.withColumns(lags | {"promo": F.coalesce("promo", F.lit(0))}).select(feats.columns)


def forecast_units(m: Models) -> DataFrame:
    """Forecast units for every lift row's week, trained on out-of-flight weeks with full history."""
    feats = unit_series_features(m)
    model = fit_forecaster(feats.where(F.col("in_flight") == 0).na.drop(subset=["units", *FORECAST_INPUTS]))
    predicted = model.transform(fill_short_history(feats).where(F.col("in_flight") == 1)).select(
        F.col("retailer_id").alias("__r"), F.col("product_id").alias("__p"),
        F.col("week_start_date").alias("__w"), F.col("prediction").alias("forecast_units"),
    )
    lift = m.fct_marketing_lift.select(
        "campaign_id", "retailer_id", "product_id", "week_start_date", "actual_units", "expected_units"
    )
    out = lift.join(
        predicted,
        (lift["retailer_id"] == predicted["__r"]) & (lift["product_id"] == predicted["__p"])
        & (lift["week_start_date"] == predicted["__w"]),
        "left",
    )
    return out.select(
        "campaign_id", "retailer_id", "product_id", "week_start_date", "actual_units",
        "expected_units", F.round("forecast_units", 2).alias("forecast_units"),
        F.round(F.col("actual_units") - F.col("forecast_units"), 2).alias("forecast_unit_lift"),
    )
