"""Statistical models for forecasts, estimates, segmentation and indexes."""
