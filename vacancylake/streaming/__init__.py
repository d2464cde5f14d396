"""Structured Streaming jobs that process all available data in the landing zone and then stop."""
