"""Exceptions for expected job failures."""


class JobError(RuntimeError):
    """Base class for job failures that the caller can act on."""


class NoRowsError(JobError):
    """A load or merge had no rows to write, which indicates an upstream problem."""


class ConcurrentWriteError(JobError):
    """A concurrent job committed to one of the same tables first; it is safe to retry."""


class SourceFailedError(JobError):
    """Some of a job's independent sources failed; results from the others were committed."""
