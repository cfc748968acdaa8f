"""Structured Streaming jobs: count-gated attempt state, particle pairing state, runners."""
