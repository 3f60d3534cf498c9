"""Structured Streaming jobs that incrementally update stored tables as ratings arrive.

Each job is a class with its own folder. `start` starts the job or resumes it from that folder, `catch_up` processes
all available data and returns, and `read` returns the stored result at any time, even from another application.
"""
