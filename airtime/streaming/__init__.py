"""Structured Streaming jobs: continuous workbook ingest and minute-model upkeep."""
