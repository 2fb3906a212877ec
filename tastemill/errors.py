"""User-facing exceptions raised by jobs."""


class JobError(Exception):
    """Base class for job failures that the caller can fix."""


class MissingInputError(JobError):
    """A path contains no input data or no committed output from an upstream job."""


class EmptyInputError(JobError):
    """The input exists but contains no usable rows."""


class OutputExistsError(JobError):
    """The output already exists and overwrite was not requested."""


class ConflictError(JobError):
    """Persisted state belongs to a different input, configuration or writer."""


class FitError(JobError):
    """A model could not be fitted."""


class ModelTooLargeError(JobError):
    """A model that must be copied to every task would exceed its size limit."""
