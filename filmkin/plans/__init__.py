"""Batch jobs: each reads its input folder, composes operators and publishes the result."""
