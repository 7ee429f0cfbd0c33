"""Structured Streaming versions of the detection and rollup jobs."""
