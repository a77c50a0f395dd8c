"""Period outputs that are written and removed incrementally by client number range."""

import math
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from minutebook.functions.numbers import is_digits
from minutebook.settings import ClientRange
from minutebook.sinks.table import Table


class Stretch(NamedTuple):
    """A client number interval ``[lower, upper)`` and the fingerprint of its billing settings."""

    lower: float
    upper: float
    stamp: str

    def overlaps(self, other: "Stretch") -> bool:
        return max(self.lower, other.lower) < min(self.upper, other.upper)


@dataclass(frozen=True)
class ClientRangeOutput:
    """The slice of a table for one period and range of ``clients``.

    A period's stored intervals are committed as metadata atomically with its rows, so the two stay
    consistent. A period without this metadata is treated as covering all clients.
    """

    table: Table
    period: str
    clients: ClientRange
    stamp: str

    def missing(self) -> list[Stretch]:
        """Return the intervals of this range that are not stored yet."""
        return reduce(_subtract_intervals, self._stored(), [self._own])

    def other_stamps(self) -> list[str]:
        """Return the fingerprints of overlapping stored intervals that differ from ``stamp``."""
        return [
            interval.stamp
            for interval in self._overlapping()
            if interval.stamp != self.stamp
        ]

    def is_stored_in_part(self) -> bool:
        return bool(self._overlapping())

    def read(self) -> DataFrame:
        return self.table.read_partition(self.period).where(_in_intervals([self._own]))

    def read_others(self) -> DataFrame:
        return self.table.read_partition(self.period).where(~_in_intervals([self._own]))

    def add(self, rows: DataFrame) -> None:
        """Append the rows in this range's missing intervals without rewriting existing files."""
        if missing := self.missing():
            new_rows = rows.where(_in_intervals(missing))
            self.table.replace_partition(
                new_rows, self.period, self._stored() + missing, extend=True
            )

    def overlay(self, rows: DataFrame) -> None:
        """Like :meth:`add`, but overwrite existing rows in the missing intervals.

        Use this for tables that contain rows for clients whose range is not stored yet.
        """
        if self._stored():
            is_new = _in_intervals(self.missing())
            unchanged_rows = self.table.read_partition(self.period).where(~is_new)
            rows = unchanged_rows.unionByName(rows.where(is_new))
        self.rebuild(rows)

    def rebuild(self, rows: DataFrame) -> None:
        """Overwrite the period with rows covering both its stored intervals and this range."""
        self.table.replace_partition(rows, self.period, self._stored() + self.missing())

    def withdraw(self, remaining: DataFrame | None = None) -> None:
        """Remove this range from the period. ``remaining`` defaults to the other clients' rows."""
        if not self.is_stored_in_part():
            return
        if remaining_intervals := _subtract_intervals(self._stored(), self._own):
            rows = self.read_others() if remaining is None else remaining
            self.table.replace_partition(rows, self.period, remaining_intervals)
        else:
            self.table.withdraw_partition(self.period)

    @property
    def _own(self) -> Stretch:
        upper = math.inf if self.clients.upper is None else self.clients.upper
        return Stretch(self.clients.lower, upper, self.stamp)

    def _stored(self) -> list[Stretch]:
        if self.period not in self.table.partitions():
            return []
        intervals = self.table.note(self.period) or [(-math.inf, math.inf, self.stamp)]
        return [Stretch(*interval) for interval in intervals]

    def _overlapping(self) -> list[Stretch]:
        return [interval for interval in self._stored() if interval.overlaps(self._own)]


def _subtract_intervals(stretches: list[Stretch], removed: Stretch) -> list[Stretch]:
    remaining = []
    for interval in stretches:
        if not interval.overlaps(removed):
            remaining.append(interval)
            continue
        segments = interval._replace(upper=removed.lower), interval._replace(
            lower=removed.upper
        )
        remaining += [segment for segment in segments if segment.lower < segment.upper]
    return remaining


def _in_intervals(stretches: list[Stretch]) -> Column:
    """Return whether ``client_number`` is in any of the intervals; false if it is non-numeric."""
    client_number = col("client_number")
    value = client_number.try_cast("double")
    predicates = (
        (value >= interval.lower)
        & ((value < interval.upper) | (interval.upper == math.inf))
        for interval in stretches
    )
    return is_digits(client_number) & reduce(or_, predicates, lit(False))
