"""Models trained on clean sales: segmentation, forecasts, recommendations and outlier detection."""
