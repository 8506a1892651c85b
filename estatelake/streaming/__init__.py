"""Structured Streaming jobs: the bronze archiver and the speed layer."""
