"""Batch jobs that read and write files.

Each ``run_*`` function takes paths, writes its outputs and returns a report. The corresponding
named queries run a job in a new working directory and return its output.
"""
