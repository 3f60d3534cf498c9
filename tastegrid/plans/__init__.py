"""Batch jobs that orchestrate operators and models, write their outputs and report the results."""
