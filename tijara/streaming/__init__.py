"""Structured Streaming jobs: incremental loads and continuously updated results.

Every stream keeps its progress in a checkpoint folder, so a stopped job
resumes where it left off; file sinks and idempotent snapshot writes make
restarts add no duplicate rows.
"""
