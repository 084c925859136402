"""Spark ML models trained on job listings."""
