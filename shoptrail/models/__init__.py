"""Models trained on clickstream data: predictions, recommendations, segments and forecasts."""
