"""Prediction, forecasting and regression models trained on the source tables."""

from readerpulse.models.clicks import earnings_per_click_fit, product_click_model
from readerpulse.models.level_shifts import wau_level_shifts
from readerpulse.models.monthly_forecast import scorecard_metric_forecast
from readerpulse.models.readers import subscriber_lapse_risk, subscription_propensity
from readerpulse.models.segments import reader_segments
from readerpulse.models.weekly_forecast import wau_forecast

__all__ = [
    "earnings_per_click_fit",
    "product_click_model",
    "reader_segments",
    "scorecard_metric_forecast",
    "subscriber_lapse_risk",
    "subscription_propensity",
    "wau_forecast",
    "wau_level_shifts",
]
