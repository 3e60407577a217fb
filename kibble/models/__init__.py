"""Spark ML jobs: title categories, payment failure, anomaly scores."""
