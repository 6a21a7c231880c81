"""Batch jobs and analyses that take DataFrames and a warehouse instead of hard-coded paths."""
