"""Models trained on the raw zone. Each is persisted and can be used for inference without retraining."""
