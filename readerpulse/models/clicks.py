"""Models of product click probability and earnings per click."""

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse import defaults
from readerpulse.functions.columns import all_not_null, safe_divide
from readerpulse.functions.rules import id_prefix
from readerpulse.functions.traffic import product_clicks, url_parameter
from readerpulse.models.classifier import with_predicted_probability
from readerpulse.operators.content import build_page_type_lookup
from readerpulse.operators.events import each_event_once, filter_site_events
from readerpulse.operators.joins import join_lookup
from readerpulse.sources.inputs import Inputs
from readerpulse.sources.schemas import PAGE_CATALOG, PAGE_EARNINGS, PAGE_EVENTS
from readerpulse.sources.workspace import materialize

CLICK_FEATURES = ["page_type", "cms_id", "source_app", "utm_source"]
NUM_HASHED_FEATURES = 4096
PENALTY = 2.0


def product_click_model(
    spark: SparkSession, data_dir: str, cutoff: date = defaults.CLICK_MODEL_CUTOFF
) -> DataFrame:
    """Model the probability that an event has a product click, and score events after the cutoff.

    The features are a few categorical columns, so training needs only the event count for each
    combination, regardless of event volume. Feature hashing keeps the model size fixed and gives
    null or unseen categories no effect.
    """
    inputs = Inputs(spark, data_dir)
    events = filter_site_events(inputs.read(PAGE_EVENTS))
    pages = build_page_type_lookup(inputs.read(PAGE_CATALOG))
    utm_source = url_parameter("url.raw", "utm_source").alias("utm_source")
    event_cols = [
        "ga_id",
        "source_app",
        utm_source,
        (product_clicks() > 0).alias("clicked"),
    ]

    def with_page_features(df: DataFrame) -> DataFrame:
        return join_lookup(df, pages, "ga_id").withColumn("cms_id", id_prefix("ga_id"))

    train_df = materialize(
        each_event_once(events.where(F.col("date") <= cutoff), *event_cols)
        .groupBy("ga_id", "source_app", "utm_source", "clicked")
        .agg(F.count("*").alias("events"))
        .transform(with_page_features)
        .groupBy(*CLICK_FEATURES, F.col("clicked").alias("label"))
        .agg(F.sum("events").alias("weight"))
    )
    encoder = FeatureHasher(
        inputCols=CLICK_FEATURES, outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    holdout_df = with_page_features(
        each_event_once(events.where(F.col("date") > cutoff), *event_cols)
    )
    scored_df = with_predicted_probability(
        holdout_df, "click_chance", train_df, encoder, PENALTY, standardize=False
    )
    return scored_df.select("event_id", "clicked", "click_chance")


def earnings_per_click_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the marginal earnings per product click for each page type.

    The least squares fit uses sums that are pre-aggregated per page before the catalog join.
    Clicks and cents are summed as integers, so subtracting the sums loses no precision.
    """
    inputs = Inputs(spark, data_dir)
    x = F.col("product_clicks").cast("decimal(19,0)")
    y = (F.col("affiliate_earnings") * 100).cast("decimal(18,0)")
    terms = {
        "observations": F.lit(1),
        "x": x,
        "y": y,
        "xx": x * x,
        "xy": x * y,
        "yy": y * y,
    }
    sums = (
        inputs.read(PAGE_EARNINGS)
        .where(all_not_null("affiliate_earnings", "product_clicks"))
        .groupBy("ga_id")
        .agg(*(F.sum(term).alias(name) for name, term in terms.items()))
        .join(build_page_type_lookup(inputs.read(PAGE_CATALOG)), "ga_id", "left")
        .groupBy("page_type")
        .agg(*(F.sum(name).alias(name) for name in terms))
    )

    def scaled_cov(a: str, b: str) -> Column:
        return F.col("observations") * F.col(a + b) - F.col(a) * F.col(b)

    cents_per_click = safe_divide(scaled_cov("x", "y"), scaled_cov("x", "x"))
    intercept_cents = safe_divide(
        F.col("y") * F.col("xx") - F.col("x") * F.col("xy"), scaled_cov("x", "x")
    )
    return sums.select(
        "page_type",
        "observations",
        (cents_per_click / 100).alias("slope"),
        (intercept_cents / 100).alias("intercept"),
        (
            cents_per_click * safe_divide(scaled_cov("x", "y"), scaled_cov("y", "y"))
        ).alias("r_squared"),
    )
