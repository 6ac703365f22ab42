"""Structured Streaming jobs.

Each job processes the files available in its input table, writes its output under ``output_dir`` and
returns the stored result. Rerunning with the same ``output_dir`` resumes from the last checkpoint.
Duplicate rows are counted once, and late data is never dropped.
"""
