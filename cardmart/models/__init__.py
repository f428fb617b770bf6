"""Models for segmentation, inactivity prediction, imputation, forecasting and anomaly detection."""
