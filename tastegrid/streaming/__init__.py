"""Structured Streaming jobs that incrementally update tables as ratings arrive.

Each job takes a stream and an output directory, and resumes from the checkpoint in that directory on restart.
"""
