"""Structured Streaming jobs: daily active accounts and log identifier hits."""
