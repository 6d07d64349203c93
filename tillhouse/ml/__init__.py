"""Training sets and Spark ML models: revenue forecasts, loyalty scores, store segments."""
