"""Structured Streaming jobs that incrementally update tables as files arrive.

No job sets a watermark, because rows can arrive weeks late and must still be counted. Each job resumes from its
checkpoint without losing or duplicating rows, and its result is independent of micro-batch boundaries.
"""
