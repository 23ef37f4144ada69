"""Structured Streaming jobs. Each resumes from a checkpoint stored in its output directory.

No job sets a watermark: readings and files can arrive weeks late and must still be processed.
"""
