"""Structured Streaming jobs over landed Bronze documents."""
