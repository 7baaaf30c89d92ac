"""Spark ML models trained on features derived by the operators."""
