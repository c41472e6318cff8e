"""Incremental jobs built on Structured Streaming.

Each run processes the files that have arrived since the last run with the same ``out_dir``, updates
the saved tables and returns their contents. A run can be interrupted at any point and retried.
"""
