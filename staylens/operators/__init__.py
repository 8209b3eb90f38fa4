"""Reusable DataFrame operators that the jobs are built from."""
