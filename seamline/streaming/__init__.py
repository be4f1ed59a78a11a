"""Structured Streaming jobs over arriving raw detail rows and crawl pages."""
