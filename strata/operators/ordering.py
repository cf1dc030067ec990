"""Sort keys with explicit NULL placement.

SQL warehouses disagree on where NULLs sort; every order in this library says
it explicitly.  A ``SortKey`` renders either as a Spark sort expression or as
a struct prefix whose natural (ascending) order equals the requested order,
which lets "first row per group" run as a partial-aggregating ``min``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SortKey:
    name: str
    descending: bool = False
    nulls_first: bool = False

    def sort_column(self) -> Column:
        c = F.col(self.name)
        if self.descending:
            return c.desc_nulls_first() if self.nulls_first else c.desc_nulls_last()
        return c.asc_nulls_first() if self.nulls_first else c.asc_nulls_last()

    def struct_fields(self, data_type: str) -> list[Column]:
        """Fields whose ascending order equals this key's order.

        Descending order is supported for numbers and dates, by negation.
        """
        c = F.col(self.name)
        flag = c.isNotNull() if self.nulls_first else c.isNull()
        if not self.descending:
            return [flag, c]
        if data_type == "date":
            return [flag, -F.unix_date(c)]
        if data_type in ("tinyint", "smallint", "int", "bigint", "float", "double") or data_type.startswith(
            "decimal"
        ):
            return [flag, -c]
        raise ValueError(f"descending struct order is not supported for {data_type} column {self.name}")


def asc(name: str) -> SortKey:
    """Ascending, NULLs last."""
    return SortKey(name)


def desc_nulls_first(name: str) -> SortKey:
    return SortKey(name, descending=True, nulls_first=True)


def keys(*names: str) -> list[SortKey]:
    """Ascending keys with NULLs last, binary string order."""
    return [SortKey(n) for n in names]
