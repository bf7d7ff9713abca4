"""Exceptions raised while building a query plan, before any rows are returned.

Validation that runs during job execution, such as strict parsing, fails the job with Spark's
``SparkRuntimeException`` instead.
"""


class RowmarkError(ValueError):
    """Base class for all rowmark errors."""


class SchemaError(RowmarkError):
    """A column is missing, has an unsupported type, or would collide with an existing name."""


class LabelError(RowmarkError):
    """Labels violate a uniqueness constraint or are incompatible with the target table."""


class MergeError(RowmarkError):
    """Merge arguments are inconsistent, or the join keys violate the declared cardinality."""


def require_choice(parameter: str, value: object, choices) -> None:
    """Raise ``ValueError`` if ``value`` is not one of ``choices``."""
    if value not in choices:
        raise ValueError(f"{parameter} must be one of {list(choices)}, not {value!r}")
