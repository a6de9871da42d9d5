"""Structured Streaming jobs: observation deliveries arrive as files and keep tables current."""
