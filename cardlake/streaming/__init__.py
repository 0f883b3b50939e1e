"""Structured Streaming jobs: live ingestion to bronze, incremental raw load,
event dedupe, order fact and card dimension maintenance, near-real-time
revenue windows and ingestion alarms."""
