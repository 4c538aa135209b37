"""Structured Streaming jobs: continuous cleaning, file ingest and feed processing.

Every job reads a folder as a stream. Where a micro-batch changes tables, it does so in ways that
can be repeated: when a query restarts from its checkpoint and Spark hands out an unfinished
micro-batch again, rows that are there already are not added twice and results come out the same,
so every record counts exactly once across stops and restarts.
"""
