"""Structured Streaming jobs over arriving plays and line corrections."""
