"""Dictionary id sets, supporting membership tests and lookup of each id's position in ascending order.

Ids are usually contiguous. Both operations then reduce to arithmetic, avoiding a join per id column on large tables.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from factloom.operators.numbering import number_rows
from factloom.storage.scratch import lasting


@dataclass(frozen=True)
class IdRange:
    """A range of ``size`` consecutive ids starting at ``first``. Pass columns to use a different range per row."""

    first: int | Column
    size: int | Column

    def _holds(self, column: str) -> Column:
        return col(column).between(self.first, self.first + (self.size - 1))

    def keep(self, rows: DataFrame, column: str) -> DataFrame:
        """Filter to rows whose ``column`` is in the set."""
        return rows.filter(self._holds(column))

    def flag(self, rows: DataFrame, column: str, flag_col: str) -> DataFrame:
        """Add a boolean ``flag_col`` indicating whether ``column`` is in the set."""
        return rows.withColumn(flag_col, coalesce(self._holds(column), lit(False)))

    def to_positions(self, rows: DataFrame, column: str) -> DataFrame:
        """Replace the ids in ``column`` with their positions."""
        return rows.withColumn(column, col(column) - self.first)

    def to_ids(self, rows: DataFrame, column: str) -> DataFrame:
        """Replace the positions in ``column`` with their ids, preserving nulls."""
        return rows.withColumn(column, col(column) + self.first)


@dataclass(frozen=True)
class IdList:
    """A set of ``size`` non-contiguous ids. Implements the ``IdRange`` interface using joins."""

    ids: DataFrame
    size: int

    @cached_property
    def _positions(self) -> DataFrame:
        return lasting(lambda: number_rows(self.ids, "position", ["id"]))

    def _replace(
        self, rows: DataFrame, column: str, key_col: str, value_col: str
    ) -> DataFrame:
        lookup = self._positions.select(
            col(key_col).alias(column), col(value_col).alias("_new")
        )
        return (
            rows.join(lookup, column, "left")
            .withColumn(column, col("_new"))
            .select(rows.columns)
        )

    def keep(self, rows: DataFrame, column: str) -> DataFrame:
        return rows.join(self.ids.toDF(column), column, "left_semi").select(
            rows.columns
        )

    def flag(self, rows: DataFrame, column: str, flag_col: str) -> DataFrame:
        members = self.ids.toDF(column).withColumn(flag_col, lit(True))
        return (
            rows.join(members, column, "left")
            .fillna(False, flag_col)
            .select(*rows.columns, flag_col)
        )

    def to_positions(self, rows: DataFrame, column: str) -> DataFrame:
        return self._replace(rows, column, "id", "position")

    def to_ids(self, rows: DataFrame, column: str) -> DataFrame:
        return self._replace(rows, column, "position", "id")


IdSet = IdRange | IdList


def build_id_set(dictionary: DataFrame) -> IdSet:
    """Build the id set of a dictionary. Its ids must be unique."""
    size, min_id, max_id = dictionary.agg(count("*"), F.min("id"), F.max("id")).first()
    if size == 0:
        return IdRange(0, 0)
    return (
        IdRange(min_id, size)
        if max_id - min_id + 1 == size
        else IdList(dictionary.select("id"), size)
    )
