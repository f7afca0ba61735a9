"""Continuous genome registration: each micro-batch of requests is registered
as the batch registration does (validate, fetch missing files, checksum,
upsert the registry).

A replayed micro-batch is harmless: its files are already stored and are not
fetched again, and an accepted id's registry row depends only on its stored
file, so logging it again leaves the same registry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from genomeframe.operators.registry import DEFAULT_GENOME_DIR
from genomeframe.plans.registry import REGISTRY_TABLE, compact_registry, register_genomes
from genomeframe.sinks.warehouse import Warehouse


def register_stream(requests: DataFrame, warehouse: Warehouse, base_url: str, work_dir: str,
                    checkpoint: str, genome_dir: str = DEFAULT_GENOME_DIR,
                    root: str | None = None, table: str = REGISTRY_TABLE,
                    available_now: bool = True) -> StreamingQuery:
    """Start a query registering the genomes of each micro-batch of ``requests``.

    Rejected ids of each batch go to a quarantine folder below ``work_dir``.
    Each micro-batch appends its registrations to the registration log with
    its batch number as sequence, so a batch costs its own size and not the
    registry's; a replayed batch appends the same rows again, which changes
    nothing. Read the registry with :func:`current_registry` and fold the log
    into the table with :func:`compact_registry` once the query has stopped.
    A log left by an earlier query is folded in before this one starts, so
    batch numbers only order registrations of one query.
    """
    compact_registry(warehouse, table)

    def register_batch(batch: DataFrame, batch_id: int) -> None:
        register_genomes(warehouse, batch, base_url, f"{work_dir}/batch-{batch_id}", genome_dir=genome_dir, root=root,
                         table=table, log_sequence=batch_id)

    writer = requests.writeStream.foreachBatch(register_batch) \
        .option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
