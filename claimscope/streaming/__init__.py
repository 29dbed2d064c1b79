"""Structured Streaming jobs over live line feeds and daily insurance files."""
