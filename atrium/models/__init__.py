"""Trained localisation models: pair rankers and per-mall fingerprint classifiers."""
