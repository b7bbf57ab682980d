"""Structured Streaming jobs: hourly statistics upserts, continuous alerts, envelope ingestion."""
