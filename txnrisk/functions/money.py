"""Exact monetary arithmetic in integer cents, so results do not depend on row order or partitioning."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk.functions.columns import as_column
from txnrisk.functions.ratios import ratio

_WIDE_DECIMAL = "decimal(38,0)"


def to_cents(dollars: Column | str) -> Column:
    return (as_column(dollars) * 100).cast("long")


def to_dollars(cents: Column | str) -> Column:
    return as_column(cents) / 100


def square_cents(cents: Column | str) -> Column:
    decimal_cents = as_column(cents).cast(_WIDE_DECIMAL)
    return decimal_cents * decimal_cents


@dataclass(frozen=True)
class Moments:
    """Summary statistics for amounts, derived from three additive columns: count, sum and sum of squares.

    Additive columns support partial aggregation and can be subtracted from running totals. They are integers, so
    identical amounts have a standard deviation of exactly 0.
    """

    count: str
    cents: str
    squares: str

    def aggregate(self, cents: Column | str) -> list[Column]:
        """Return the aggregate expressions for the count, sum and sum of squares."""
        return [
            F.count(cents).alias(self.count),
            F.sum(cents).alias(self.cents),
            F.sum(square_cents(cents)).alias(self.squares),
        ]

    @property
    def mean(self) -> Column:
        """Mean in dollars, or null if there are no amounts."""
        return ratio(self.cents, F.col(self.count) * 100)

    @property
    def stddev(self) -> Column:
        """Sample standard deviation in dollars, or null for fewer than two amounts."""
        return to_dollars(self._stddev_cents)

    def zscore(self, cents: Column | str) -> Column:
        """Return the amount's z-score: 0 if the standard deviation is 0, and null if it is undefined."""
        stddev_cents = self._stddev_cents
        return F.when(stddev_cents == 0, 0.0).otherwise(
            ratio(self._excess_cents(cents), stddev_cents)
        )

    def exceeds(self, cents: Column | str, n_stddevs: float) -> Column:
        """Check whether the amount is more than `n_stddevs` standard deviations above the mean."""
        return self._excess_cents(cents) > self._stddev_cents * n_stddevs

    @property
    def _stddev_cents(self) -> Column:
        count = F.col(self.count).cast(_WIDE_DECIMAL)
        return F.sqrt(
            ratio(
                count * F.col(self.squares) - square_cents(self.cents),
                count * (count - 1),
            )
        )

    def _excess_cents(self, cents: Column | str) -> Column:
        return as_column(cents) - ratio(self.cents, self.count)
