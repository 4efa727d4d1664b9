"""Structured Streaming jobs. Each keeps a table up to date and resumes from its checkpoint.

No job sets a watermark: a message may contain two years of bars, or correct a day months later.
"""
