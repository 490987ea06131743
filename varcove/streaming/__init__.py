"""Structured Streaming jobs over landed VCF lines."""
