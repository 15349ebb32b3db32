"""Jobs: functions of ``(spark, data_dir)`` that read the input tables and return a report.

A job that writes takes an ``output_dir``, publishes a new version of its output there, and returns the rows read
back from it. Without ``output_dir``, it writes to a scratch directory that exists for the application's lifetime.
"""
