"""Hyperparameter and split seed searches, and reports built from search logs."""
