"""Structured Streaming jobs that keep reports current as data arrives."""
