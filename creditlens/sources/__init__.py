"""Loan tables, CSV delivery files and output folders."""
