"""Exact ratio arithmetic that avoids double rounding.

Decimal division rounds its own result, so rounding that result again can be off by one in the
last place. A ``Ratio`` stores numerator and denominator separately and divides only at the end.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from rxmill.schemas import MONEY


@dataclass(frozen=True)
class Ratio:
    """An exact fraction with a decimal numerator. A zero denominator is represented as null."""

    numerator: Column
    denominator: Column

    def minus(self, other: Ratio) -> Ratio:
        """Subtract ``other`` from this ratio."""
        return Ratio(
            self.numerator * other.denominator - other.numerator * self.denominator,
            _as_decimal(self.denominator) * other.denominator,
        )

    def percent_above(self, base: Ratio) -> Ratio:
        """Return the percentage change from ``base`` to this ratio."""
        return percent_change(
            self.numerator * base.denominator, base.numerator * self.denominator
        )

    def compare(self, threshold: float) -> Column:
        """Return 1, 0 or -1 if the exact ratio is above, equal to or below the threshold."""
        difference = self.numerator - self.denominator * Decimal(str(threshold))
        return F.signum(difference) * F.signum(self.denominator)

    def rounded(
        self, scale: int, *, precision: int = 18, half_even: bool = False
    ) -> Column:
        """Round to ``scale`` decimal places, with ties away from zero unless ``half_even``."""
        scaled = self.numerator * 10 ** (scale + 1)
        truncated = F.call_function("div", scaled, self.denominator) * (
            Decimal("0.1") ** (scale + 1)
        )
        result = F.round(truncated, scale)
        if half_even:
            is_exact = F.try_mod(scaled, self.denominator) == 0
            result = F.when(is_exact, F.bround(truncated, scale)).otherwise(result)
        return result.cast(DecimalType(precision, scale))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Ratio:
    """Return the ratio of two integer or decimal columns, null if the denominator is zero."""
    return Ratio(_as_decimal(numerator), _null_if_zero(denominator))


def percent(part: Column | str, total: Column | str) -> Ratio:
    """Return ``part`` as a percentage of ``total``."""
    return Ratio(_to_column(part) * Decimal(100), _null_if_zero(total))


def percent_change(new: Column | str, old: Column | str) -> Ratio:
    """Return the change from ``old`` to ``new`` as a percentage of ``old``."""
    return percent(_to_column(new) - _to_column(old), old)


def sortable_quotient(amount: Column | str, count: Column | str) -> Column:
    """Divide to 18 or more decimal places for ranking; unlike with doubles, equal ratios tie."""
    return F.try_divide(amount, _as_decimal(count))


def unit_cost(
    cost: Column | str,
    items: Column | str,
    scale: int = 2,
    *,
    precision: int = 18,
    half_even: bool = False,
) -> Column:
    """Divide cost by an integer item count, rounding like ``Ratio`` but several times faster.

    The quotient has 22 decimal places, enough to distinguish an exact tie from any other value.
    """
    quotient = F.try_divide(_to_column(cost).cast(MONEY), items)
    round_fn = F.bround if half_even else F.round
    return round_fn(quotient, scale).cast(DecimalType(precision, scale))


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _null_if_zero(value: Column | str) -> Column:
    return F.when(_to_column(value) != 0, _to_column(value))


def _as_decimal(value: Column | str) -> Column:
    """Widen integers to decimals so that products cannot overflow, preserving the scale."""
    return _to_column(value) * Decimal(1)
