"""Batch jobs. Each composes operators, writes to a warehouse and is safe to rerun after an interruption."""
