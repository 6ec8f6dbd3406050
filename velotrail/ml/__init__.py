"""Model preparation and training: splits, scalers, window augmentation, route-time and power models."""
