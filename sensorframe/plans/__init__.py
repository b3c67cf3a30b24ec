"""End-to-end jobs: feeds, quality reports, forecasts, anomaly detection, models, accuracy analysis."""
