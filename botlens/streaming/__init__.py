"""Structured Streaming jobs that keep tables and reports current as data lands."""
