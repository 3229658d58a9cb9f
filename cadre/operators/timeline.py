"""The ordered sequence of monthly roster snapshots."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from cadre.career import IT_ANALYSTS, Career
from cadre.functions.text import position_in, value_at
from cadre.operators.links import filter_base_rows


class Timeline:
    """Snapshots in lexicographic order. Adjacent ones count as consecutive despite calendar gaps.

    With only one entry per month, the list is inlined in query plans as a literal to avoid a join.
    """

    def __init__(self, snapshots: Iterable[str]) -> None:
        self.snapshots = sorted(set(snapshots))

    @classmethod
    def of(cls, df: DataFrame) -> "Timeline":
        """Build a timeline from the distinct snapshots in a DataFrame."""
        return cls(row.snapshot for row in df.select("snapshot").distinct().collect())

    @classmethod
    def of_cohort(cls, registry: DataFrame, career: Career = IT_ANALYSTS) -> "Timeline":
        """Build the career's timeline from a column-pruned scan, without building its roster."""
        return cls.of(filter_base_rows(registry, career))

    def __len__(self) -> int:
        return len(self.snapshots)

    def __or__(self, other: "Timeline") -> "Timeline":
        return Timeline(self.snapshots + other.snapshots)

    def position(self, snapshot_col: str = "snapshot") -> Column:
        """Return the 1-based position of the column's snapshot in the timeline."""
        return position_in(self.snapshots, col(snapshot_col))

    def at(self, position: Column) -> Column:
        """Return the snapshot at a position, or null if it is out of range."""
        return value_at(self.snapshots, position)

    def is_last(self, snapshot_col: str = "snapshot") -> Column:
        """Return whether the column holds the latest snapshot."""
        return col(snapshot_col).isin(self.snapshots[-1:])
