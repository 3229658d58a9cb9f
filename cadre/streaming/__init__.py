"""Structured Streaming jobs that incrementally update stored results.

Each job stores its tables and checkpoint in one folder, and resumes when restarted on that
folder. Batch processing is idempotent, and late rows are never dropped.
"""
