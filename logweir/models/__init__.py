"""Models learned from traffic: abuse scores, clusters, forecasts, anomalies and path templates."""
