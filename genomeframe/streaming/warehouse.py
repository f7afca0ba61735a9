"""Streaming versions of the warehouse jobs.

* ``append_wide_rows``: assembly rows arriving as a stream are joined on
  arrival to the static source tables and appended to ``atb_tables``.
* ``append_new_sample_runs``: each new (sample, run) pair of a run stream is
  emitted once and appended to ``nf_stats`` with empty QC columns.
* ``maintain_species_counts``: a running count of wide rows per species,
  kept without building the wide rows.

Every query keeps its progress in a checkpoint folder and writes to a warehouse
table. A micro-batch that a restart repeats adds nothing, so no row is lost or
repeated; aggregate and de-duplication state lives
in the state store and is restored from the checkpoint. No watermark is used: the data carries
no event time that bounds lateness, and no row may be dropped for arriving
late, so de-duplication state grows with the number of distinct pairs. Use
the RocksDB state store provider for large state (see ``STATE_STORE_CONF``).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from genomeframe.functions.columns import col, require_column
from genomeframe.operators.curation import RUN_KEY, empty_stats_scaffold
from genomeframe.operators.fanout import KEY_COLUMNS, WEIGHT, key_columns, right_key_factors
from genomeframe.operators.joins import WIDE_RIGHT_TABLES, sample_wide_table, wide_column_origins
from genomeframe.plans.warehouse import STATS_TABLE, WIDE_TABLE
from genomeframe.session import shared_dir
from genomeframe.sinks.buckets import BUCKET, DEFAULT_BUCKETS, bucket_of, kept_in_buckets
from genomeframe.sinks.warehouse import Warehouse
from genomeframe.sources.schemas import KEY, NF_STATS

SPECIES_TABLE = "species_counts"

# Session setting that keeps streaming state in RocksDB on local disk with
# checkpointed snapshots, instead of in executor memory.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def _start(writer, available_now: bool, path: str | None = None) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(path) if path else writer.start()


def restrict_to_keys(df: DataFrame, keys: DataFrame, key: str = KEY) -> DataFrame:
    """Rows of ``df`` whose key (NULL matching NULL) is among ``keys``.

    ``keys`` holds the key pair columns of :func:`key_columns`. It is the small
    side of a semi-join, which Spark broadcasts when its measured size allows;
    the large side is then filtered where it is read instead of shuffled.
    """
    pairs = key_columns(df, key)
    tagged = df.select("*", *pairs)
    return tagged.join(keys, KEY_COLUMNS, "left_semi").drop(*KEY_COLUMNS)


def _add_batches(rows: DataFrame, warehouse: Warehouse, table: str, checkpoint: str,
                 available_now: bool, prepare: Callable[[DataFrame], DataFrame] | None = None
                 ) -> StreamingQuery:
    """Start a query adding each micro-batch to ``table`` once. Batches are named by the
    id that the checkpoint keeps for its query, so those of another one never clash."""
    def add(batch: DataFrame, number: int) -> None:
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        warehouse.add_batch(table, prepare(batch) if prepare else batch, f"{query}-{number}")

    return _start(rows.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint),
                  available_now)


def append_wide_rows(assembly: DataFrame, static_sources: Mapping[str, DataFrame],
                     warehouse: Warehouse, checkpoint: str, available_now: bool = True,
                     table: str = WIDE_TABLE, buckets: int = DEFAULT_BUCKETS) -> StreamingQuery:
    """Start a query appending the wide rows of arriving assembly rows to ``table``.

    ``static_sources`` holds ``assembly_stats``, ``checkm2``, ``run`` and
    ``sylph``. Matching, column names and fan-out are those of the batch wide
    table. The static tables are stored in ``buckets`` by sample once, at start. Each
    micro-batch reads only the buckets of its samples and cuts them down to its keys,
    so only matching static rows are shuffled. Take more buckets for larger tables.
    """
    if not warehouse.exists(table):
        schema = wide_schema(assembly, static_sources)
        warehouse.replace(table, warehouse.spark.createDataFrame([], schema))

    stored = {name: kept_in_buckets(static_sources[name], require_column(static_sources[name], KEY),
                                    buckets) for name in WIDE_RIGHT_TABLES}

    def widen(batch: DataFrame) -> DataFrame:
        keys = batch.select(*key_columns(batch)).distinct()
        touched = [row[0] for row in batch.select(
            bucket_of(require_column(batch, KEY), buckets)).distinct().collect()]
        return sample_wide_table({"assembly": batch, **{
            name: restrict_to_keys(rows.where(F.col(BUCKET).isin(touched)).drop(BUCKET), keys)
            for name, rows in stored.items()}})

    return _add_batches(assembly, warehouse, table, checkpoint, available_now, widen)


def wide_schema(assembly: DataFrame, static_sources: Mapping[str, DataFrame]) -> StructType:
    """Schema of the wide rows of ``assembly``."""
    sources = {"assembly": assembly, **static_sources}
    return StructType([StructField(name, sources[table].schema[column].dataType)
                       for name, (table, column) in wide_column_origins(sources).items()])


def append_new_sample_runs(run: DataFrame, warehouse: Warehouse, checkpoint: str,
                           available_now: bool = True, table: str = STATS_TABLE
                           ) -> StreamingQuery:
    """Start a query appending each new (sample, run) pair to ``table`` once, with NULL
    QC columns."""
    if not warehouse.exists(table):
        warehouse.replace(table, empty_stats_scaffold(warehouse.spark))
    pairs = run.select(col(require_column(run, KEY)).alias(KEY),
                       col(require_column(run, RUN_KEY)).alias(RUN_KEY)).dropDuplicates()
    extra = [F.lit(None).cast(f.dataType).alias(f.name)
             for f in NF_STATS.fields if f.name not in (KEY, RUN_KEY)]
    return _add_batches(pairs.select(KEY, RUN_KEY, *extra), warehouse, table, checkpoint,
                        available_now)


def maintain_species_counts(assembly: DataFrame, static_sources: Mapping[str, DataFrame],
                            warehouse: Warehouse, checkpoint: str, available_now: bool = True,
                            table: str = SPECIES_TABLE) -> StreamingQuery:
    """Start a query keeping ``(species, count)`` of the wide rows current in ``table``.

    The static tables are reduced once, at start, to the number of wide rows
    per species that one assembly row of each key yields; that table is
    checkpointed to the shared folder. Each arriving assembly row then joins
    one small table instead of four, and the running sums are aggregate state.
    After each micro-batch the complete table of counts replaces the previous
    one, so replaying a batch after a restart writes the same result.
    """
    sylph = static_sources["sylph"]
    shared_dir(assembly.sparkSession)
    factors = right_key_factors(static_sources, "sylph", require_column(sylph, "Species"),
                                "species").checkpoint(eager=True)
    rows = assembly.select(*key_columns(assembly))
    counts = (rows.join(factors, KEY_COLUMNS, "left")
              .groupBy("species")
              .agg(F.sum(F.coalesce(F.col(WEIGHT), F.lit(1).cast("bigint"))).alias("count")))

    def replace_counts(batch: DataFrame, _batch_id: int) -> None:
        warehouse.replace(table, batch)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(replace_counts)
              .option("checkpointLocation", checkpoint))
    return _start(writer, available_now)
