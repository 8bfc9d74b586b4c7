"""Structured Streaming jobs.

No job sets a watermark, because late-arriving leaks must not be dropped. Each job stores its
checkpoint alongside its output, so restarting with the same folder resumes where it stopped.
"""
