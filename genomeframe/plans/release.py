"""Taking over releases of the collection: whole ones and increments."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genomeframe.operators.joins import WIDE_RIGHT_TABLES, sample_wide_table
from genomeframe.plans.warehouse import WIDE_TABLE
from genomeframe.sinks.buckets import replace_keys
from genomeframe.sinks.warehouse import Warehouse
from genomeframe.sources.schemas import KEY, SCHEMAS, SOURCE_TABLES
from genomeframe.sources.sqlite import DEFAULT_PARTITIONS, read_sqlite

QUARANTINE_TABLE = "release_quarantine"


def load_sqlite_release(warehouse: Warehouse, path: str, partitions: int = DEFAULT_PARTITIONS
                        ) -> dict[str, DataFrame]:
    """Store the five source tables of the release in the SQLite file at ``path``.

    Dates and times are stored as text in UTC there. The warehouse's tables are replaced
    only when all five are completely loaded; a value that doesn't fit its column's type
    stops the load before that.
    """
    return warehouse.replace_all({
        name: read_sqlite(warehouse.spark, path, name, partitions, SCHEMAS[name])
        for name in SOURCE_TABLES})


def apply_release(warehouse: Warehouse, increment: DataFrame, sources: Mapping[str, DataFrame],
                  table: str = WIDE_TABLE) -> DataFrame:
    """Replace the samples of an incremental release in the stored wide table.

    ``increment`` holds the release's assembly rows, ``sources`` the other four source
    tables. The samples' stored rows go and their new wide rows are added; all other
    rows stay, also those without a sample. Increment rows without a sample change
    nothing and are stored as ``release_quarantine``. The table must be stored in
    buckets by sample; only buckets with samples of the increment are written again.
    """
    known = F.col(KEY).isNotNull()
    warehouse.replace(QUARANTINE_TABLE, increment.where(~known))
    increment = increment.where(known)
    keys = increment.select(KEY).distinct()
    # Other samples' rows are left out before the join, so it shuffles the increment's alone.
    own = {name: sources[name].join(keys, KEY, "left_semi") for name in WIDE_RIGHT_TABLES}
    return replace_keys(warehouse, table, keys, sample_wide_table({"assembly": increment, **own}))
