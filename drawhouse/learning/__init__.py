"""Models trained on the star schema: churn, segments, recommendations, forecasts and outliers."""
