"""Batch jobs that write warehouse tables. Each is safe to rerun after a failure."""
