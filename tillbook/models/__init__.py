"""Forecasting, scoring and segmentation models trained on cleaned orders."""
