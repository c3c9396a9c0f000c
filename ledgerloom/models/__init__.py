"""Models trained on postings for forecasting, recommendations, risk scoring and segmentation."""
