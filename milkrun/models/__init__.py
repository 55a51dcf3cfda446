"""Statistical models for rejection root cause analysis, prediction, forecasting and segmentation."""
