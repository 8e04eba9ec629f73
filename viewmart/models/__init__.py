"""Models trained on view events: recommendations, cart propensity, forecasts and segmentation."""
