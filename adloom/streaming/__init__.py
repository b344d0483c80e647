"""Structured Streaming consumers for topics, feeds and upload folders."""
