"""Structured Streaming jobs that keep day tables and rolling metrics current."""
