"""Structured Streaming jobs that incrementally update tables from order lines, change events and files.

Every job is a :class:`~salesmart.streaming.job.StreamJob`. It stores its checkpoint and its tables in one
directory and resumes from the checkpoint on restart.
"""
