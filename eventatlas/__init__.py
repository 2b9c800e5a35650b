"""Spark jobs that turn a worldwide feed of coded news events into district-level unrest metrics."""

__version__ = "0.1.0"
