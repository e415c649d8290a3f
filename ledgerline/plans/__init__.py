"""Batch jobs that run several operators end to end and write their results."""
