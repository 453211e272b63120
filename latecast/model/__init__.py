"""The late-delivery model: its features, training, tuning, storage, scoring and evaluation."""
