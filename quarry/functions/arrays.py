"""Array and map column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def join_list(c: Column | str, sep: str = ", ") -> Column:
    """Array of strings -> one delimited string."""
    col = F.col(c) if isinstance(c, str) else c
    return F.array_join(col, sep)


def cells_to_record(cells: Column | str, names: list[str] | Column) -> Column:
    """Pair a cell list with names by position, as a map.

    Further cells are cut and missing ones are null. If a name repeats, its
    first position counts.
    """
    col = F.col(cells) if isinstance(cells, str) else cells
    keys = names if isinstance(names, Column) else F.array(*[F.lit(n) for n in names])
    distinct = F.array_distinct(keys)
    values = F.transform(distinct, lambda key: F.get(col, F.array_position(keys, key).cast("int") - 1))
    return F.map_from_arrays(distinct, values)
