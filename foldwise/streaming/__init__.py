"""Structured Streaming jobs that incrementally update ingested rows, predictions and metrics."""
