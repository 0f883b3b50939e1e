"""Domain plans: silver models, gold marts, reports, data checks, ingestion
and monitoring jobs, each built from the generic operators and functions."""
