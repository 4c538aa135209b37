"""Reusable DataFrame building blocks of the jobs."""
