"""Batch jobs. Each takes its table locations, is safe to rerun, and has a CLI command."""
