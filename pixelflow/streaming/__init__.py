"""Structured Streaming versions of the incremental jobs.

Each stream job equals its batch twin on a finite input, whatever the split into
micro-batches, and resumes from its checkpoint after a restart.
"""
