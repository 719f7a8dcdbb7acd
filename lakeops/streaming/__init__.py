"""Structured Streaming jobs: the fleet's polling workers and the web-sales ingest as continuous
queries with checkpoints, whose final results equal their batch forms."""
