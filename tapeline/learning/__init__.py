"""Models trained on Silver trades: segmentation, late arrivals, volume forecasts and anomalies."""
