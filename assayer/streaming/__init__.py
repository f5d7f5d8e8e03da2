"""Structured Streaming jobs that process files arriving in a table's folder.

Each job processes the available files and returns its result, or keeps running if ``follow`` is
set. Checkpoints are stored in the output location, so a later call with the same location resumes
where the previous run stopped, without losing or duplicating rows.
"""
