"""Models trained on warehouse data: forecasting, segmentation, factor models and anomaly detection."""
