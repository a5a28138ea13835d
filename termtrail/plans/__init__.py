"""Batch jobs that combine sources, operators and outputs into end-to-end pipelines."""
