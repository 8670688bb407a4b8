"""Grid level attributes as literals, so that looking up a level's cell size or threshold needs no join."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from hexgrowth.grid import Level


def _sql_literal(value: int | float | str | None) -> str:
    if value is None:
        return "NULL"
    return f"{value!r}D" if isinstance(value, float) else repr(value)


def explode_constant_rows(rows: Iterable[Mapping[str, int | float | str]]) -> Column:
    """Return a generator expression for ``select`` that cross joins the input with a few constant rows."""
    struct_args = (
        ", ".join(f"'{name}', {_sql_literal(value)}" for name, value in row.items())
        for row in rows
    )
    return expr(
        "inline(array("
        + ", ".join(f"named_struct({args})" for args in struct_args)
        + "))"
    )


def level_attribute(
    levels: Sequence[Level], attribute: str, level_col: str = "level"
) -> Column:
    """Look up a ``Level`` attribute by the index in ``level_col``. Null if that level is not in ``levels``."""
    values_by_index = {level.index: getattr(level, attribute) for level in levels}
    literals = ", ".join(
        _sql_literal(values_by_index.get(index))
        for index in range(max(values_by_index) + 1)
    )
    return expr(f"get(array({literals}), {level_col})")
