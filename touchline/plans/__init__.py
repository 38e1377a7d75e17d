"""Execution planning utilities: lineage truncation and concurrent jobs."""
