"""Models trained on the data lake: user segmentation, forecasting, quota breach prediction and anomaly detection."""
