"""Calls to external services from executors, with bounded concurrency and retries."""
