"""Models trained on warehouse data. Each takes ``(spark, data_dir)``, like a report."""

from starwright.models.anomalies import cart_anomaly_scores
from starwright.models.categories import category_prediction
from starwright.models.forecast import demand_forecast
from starwright.models.recommendations import product_recommendations
from starwright.models.repeat_purchase import repeat_purchase_scores
from starwright.models.segments import customer_segments

__all__ = [
    "cart_anomaly_scores",
    "category_prediction",
    "customer_segments",
    "demand_forecast",
    "product_recommendations",
    "repeat_purchase_scores",
]
