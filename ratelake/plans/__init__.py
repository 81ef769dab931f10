"""Batch jobs for the data lake. Each can be safely rerun after an interruption."""
