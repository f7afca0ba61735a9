"""Column helpers shared by the operators: quoting and lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """A column reference that survives dots, spaces and backticks in names."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(quoted(name))


def find_column(df: DataFrame, name: str) -> str | None:
    """The column of ``df`` whose name equals ``name`` ignoring case, if any."""
    wanted = name.lower()
    for column in df.columns:
        if column.lower() == wanted:
            return column
    return None


def require_column(df: DataFrame, name: str) -> str:
    found = find_column(df, name)
    if found is None:
        raise ValueError(f"no column named {name!r} (ignoring case) among {df.columns}")
    return found
