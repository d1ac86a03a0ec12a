"""Errors raised by the jobs; all derive from ``PipelineError``."""


class PipelineError(RuntimeError):
    """A job could not produce trustworthy output."""
