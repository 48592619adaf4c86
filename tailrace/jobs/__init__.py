"""Batch jobs. Each validates before writing and is safe to rerun after an interruption."""
