"""Statistical models of historical readings: trends, seasonality, forecasts and fault scores."""
