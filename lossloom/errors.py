"""Actionable validation errors, raised before any expensive work starts."""

from collections.abc import Mapping


class InputError(ValueError):
    """The input tables or settings are invalid."""


class TooManyCategoriesError(InputError):
    """The cardinality of one or more categorical columns exceeds the number of tree bins."""

    def __init__(self, cardinalities: Mapping[str, int], bins: int):
        self.columns = tuple(cardinalities)
        details = ", ".join(
            f"{name} ({count})" for name, count in cardinalities.items()
        )
        super().__init__(
            f"More categories than the {bins} bins in {details}; drop them or raise the bins"
        )


class TooFewRowsError(InputError):
    """Too few training rows: trees need one bin per category but cap bins at the row count."""

    def __init__(self):
        super().__init__("There are fewer training rows than a column has categories")
