"""Batch jobs that maintain tables and folders."""
