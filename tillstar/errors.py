"""Exception types raised by tillstar."""


class TillstarError(Exception):
    """Base class for all tillstar errors."""


class MissingInputError(TillstarError, FileNotFoundError):
    """An input path, a warehouse or one of its tables does not exist."""


class IncompleteLoadError(TillstarError):
    """A star is being refreshed, or its last refresh stopped midway."""


class OutputConflictError(TillstarError, FileExistsError):
    """An output path contains files that this library did not write."""


class MissingColumnsError(TillstarError):
    """An input exists but is missing required columns."""


class UnreadableWorkbookError(TillstarError):
    """A file exists but is not a complete .xlsx workbook."""


class InvalidCellsError(TillstarError):
    """A strict load found cells that cannot be cast to their column's type."""


class QualityCheckError(TillstarError):
    """A table or report failed a data quality check."""


class TooManyValuesError(TillstarError):
    """A bounded collection, such as the list of class names, exceeds its size limit."""
