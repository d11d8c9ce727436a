"""Spark jobs for audience and revenue reporting on a publisher's site."""

__version__ = "0.1.0"
