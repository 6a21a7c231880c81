"""Distributed operators that Spark does not provide, built from DataFrame operations."""
