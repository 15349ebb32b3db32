"""Structured Streaming jobs that incrementally update tables as page views arrive.

Page views can arrive weeks late and none may be dropped, so these jobs use no watermark. Their results
match those of the batch jobs regardless of arrival order, micro-batch boundaries and restarts.
"""
