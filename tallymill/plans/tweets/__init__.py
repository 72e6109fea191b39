"""Labelled tweets: ingestion, text cleaning, per-sentiment term analysis and classification."""
