"""Batch jobs that compose operators and publish tables and reports to an output location."""
