"""Structured Streaming jobs.

Each job stores its tables and checkpoint in ``out_dir``. When restarted with the same directory, it
resumes from the checkpoint without losing or duplicating rows. No job sets a watermark, because rows
can arrive months late and must not be dropped.
"""
