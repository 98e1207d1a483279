"""Threshold-based binning of weights and quantities."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from foliomill.functions.exact import exceeds


@dataclass(frozen=True)
class ThresholdBins:
    """Bins with exclusive lower bounds, highest first, and a default label for other values and nulls."""

    above: tuple[tuple[int, str], ...]
    rest: str

    def label(self, number: Column) -> Column:
        """Return the bin label for a double."""
        return self._first_match(lambda threshold: number > threshold)

    def label_exact(self, exact_sum: Column) -> Column:
        """Return the bin label for an exact sum."""
        return self._first_match(lambda threshold: exceeds(exact_sum, threshold))

    def _first_match(self, is_above: Callable[[int], Column]) -> Column:
        return coalesce(
            *[when(is_above(threshold), label) for threshold, label in self.above],
            lit(self.rest),
        )


# Thresholds and labels for the refined table's two size class columns.
WEIGHT_CLASSES = ThresholdBins(above=((2, "Alto"), (1, "Médio")), rest="Baixo")
QUANTITY_CLASSES = ThresholdBins(
    above=((1_000_000_000, "Bilhões"), (1_000_000, "Milhões")), rest="Milhares"
)
