"""Column expressions: log line parsing and time helpers."""

from loglens.functions import logs, patterns, time

__all__ = ["logs", "patterns", "time"]
