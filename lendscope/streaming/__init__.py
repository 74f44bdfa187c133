"""Structured Streaming versions of ingest, current state, alerts and running reports."""
