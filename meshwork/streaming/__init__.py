"""Structured Streaming jobs: dedupe, line loading, incremental components and product."""
