"""Streaming versions of the batch jobs. Each resumes from its output directory without data loss or duplicates."""
