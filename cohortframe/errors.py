"""Exceptions raised for invalid study data."""


class CurationError(ValueError):
    """Base class for errors caused by invalid input."""


class MissingColumnsError(CurationError):
    """A table is missing columns that the job requires."""


class UnsupportedOptionError(CurationError):
    """An item order or missing-item rule is not defined for the instrument."""


class OutOfRangeError(CurationError):
    """An answer is outside its instrument's valid range."""


class NonIntegerValueError(CurationError):
    """An integer column contains a non-integer value."""


class UnreadableFileError(CurationError):
    """A study table file is not valid TSV."""


class SidecarError(CurationError):
    """Sidecars are malformed or missing required values."""


class LayoutError(CurationError):
    """File names violate the layout rules."""


class NotConvergedError(CurationError):
    """An iterative fit failed to converge on the input data."""
