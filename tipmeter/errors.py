"""Exception types with actionable messages for operators."""


class TipmeterError(Exception):
    """Base class for all errors explicitly raised by this library."""


class InputError(TipmeterError):
    """Raised when an input or one of its required columns is missing."""


class ArtifactError(TipmeterError):
    """Raised when an artifact is missing, unreadable or has an unexpected layout."""

    def __init__(self, artifact: str, problem: str):
        super().__init__(f"Artifact '{artifact}' {problem}")
        self.artifact = artifact


class ReconciliationError(TipmeterError):
    """Raised when a job's outputs do not account for all of its input rows."""
