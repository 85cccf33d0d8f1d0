"""Models trained on loan data: pricing, risk, segmentation, forecasting and anomaly detection."""
