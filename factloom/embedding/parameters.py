"""Model parameter values, stored as one DataFrame for entities and one for relations."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, inline, lit, struct, when

from factloom.embedding.models import PackedLayout, Parameter
from factloom.functions.vectors import (
    filled_vector,
    is_valid_vector,
    l1_norm,
    squared_norm,
    unit_vector,
    cast_to_double,
)


@dataclass(frozen=True)
class Parameters:
    """Parameter specifications and the tables that hold their values.

    ``tables`` maps 'entity' and 'relation' to a DataFrame with a unique ``id`` and one array column per parameter.
    An array is *valid* if it has its declared length and only finite values; invalid arrays are treated as missing.
    ``by`` lists the grouping columns that identify independent models within the tables. ``flawless`` indicates
    that all arrays are known to be valid, so validation is skipped.
    """

    specs: tuple[Parameter, ...]
    tables: Mapping[str, DataFrame]
    by: tuple[str, ...] = ()
    flawless: bool = False

    def _usable(self, specs: Sequence[Parameter]) -> Column:
        checks = (
            []
            if self.flawless
            else [is_valid_vector(col(spec.name), spec.length) for spec in specs]
        )
        return reduce(and_, checks, lit(True))

    def _or_else(self, spec: Parameter, fallback: Column) -> Column:
        return when(self._usable([spec]), col(spec.name)).otherwise(fallback)

    def of(self, owner: str) -> list[Parameter]:
        """Return the parameter specifications for ``owner``."""
        return [spec for spec in self.specs if spec.owner == owner]

    def only(self, specs: Sequence[Parameter]) -> "Parameters":
        """Select the given parameters, in the given order."""
        missing = [
            f"{spec.name} of shape {spec.shape}"
            for spec in specs
            if spec not in self.specs
        ]
        if missing:
            raise ValueError(
                f"these parameters belong to another model: they lack {', '.join(missing)}"
            )
        tables = {
            owner: df.select(
                *self.by, "id", *[spec.name for spec in specs if spec.owner == owner]
            )
            for owner, df in self.tables.items()
        }
        return replace(self, specs=tuple(specs), tables=tables)

    def renamed(self, old_name: str, new_name: str) -> "Parameters":
        """Return a copy with one parameter renamed."""
        specs = tuple(
            spec._replace(name=new_name) if spec.name == old_name else spec
            for spec in self.specs
        )
        tables = {
            owner: df.withColumnRenamed(old_name, new_name)
            for owner, df in self.tables.items()
        }
        return replace(self, specs=specs, tables=tables)

    def rows(self) -> DataFrame:
        """Unpivot the tables to one ``param, id, vals`` row per valid array, with values cast to double."""
        unpivoted_dfs = []
        for owner, df in self.tables.items():
            structs = [
                struct(
                    lit(spec.name).alias("param"),
                    cast_to_double(self._or_else(spec, lit(None))).alias("vals"),
                )
                for spec in self.of(owner)
            ]
            unpivoted_df = df.select(*self.by, "id", inline(array(*structs)))
            unpivoted_dfs.append(unpivoted_df.select(*self.by, "param", "id", "vals"))
        return reduce(DataFrame.union, unpivoted_dfs).dropna(subset="vals")

    def complete(self, owner: str) -> DataFrame:
        """Return the rows of ``owner``'s table whose arrays are all valid."""
        return self.tables[owner].filter(self._usable(self.of(owner)))

    def incomplete(self, owner: str) -> DataFrame:
        """Return the rows of ``owner``'s table with at least one missing or invalid array."""
        return self.tables[owner].filter(~self._usable(self.of(owner)))

    def packed(self, owner: str, optional: Sequence[Parameter] = ()) -> DataFrame:
        """Concatenate the arrays of each ``id`` into ``vals``, dropping ids that are missing a required array.

        Missing ``optional`` arrays are filled with NaN.
        """
        arrays = [
            (
                self._or_else(spec, filled_vector(math.nan, spec.length))
                if spec in optional
                else col(spec.name)
            )
            for spec in self.of(owner)
        ]
        has_required = self._usable(
            [spec for spec in self.of(owner) if spec not in optional]
        )
        return (
            self.tables[owner]
            .filter(has_required)
            .select(*self.by, "id", concat(*arrays).alias("vals"))
        )

    def with_packed(self, packed_tables: Mapping[str, DataFrame]) -> "Parameters":
        """Return a copy with the complete rows replaced from ``packed_tables``, preserving incomplete rows."""
        tables = {}
        for owner, packed_df in packed_tables.items():
            spans = PackedLayout(self.specs, owner).columns.items()
            arrays = [
                F.slice("vals", span.start + 1, span.stop - span.start).alias(name)
                for name, span in spans
            ]
            unpacked_df = packed_df.select(*self.by, "id", *arrays)
            tables[owner] = (
                unpacked_df
                if self.flawless
                else unpacked_df.unionByName(self.incomplete(owner))
            )
        return replace(self, tables=tables)


def compute_norms(parameters: Parameters) -> DataFrame:
    """Compute the L1 norm (``l1``), squared L2 norm (``l2``) and unit vector (``unit``) of each valid array."""
    vals = col("vals")
    norm_cols = {
        "l1": l1_norm(vals),
        "l2": squared_norm(vals),
        "unit": unit_vector(vals),
    }
    return parameters.rows().withColumns(norm_cols).drop("vals")
