"""Streaming state persisted between micro-batches in a table alongside the checkpoint.

Spark's per-key stateful operators send all rows for a key to one task. The state table is updated with a
`MergeRule` instead, which aggregates before the shuffle and therefore tolerates hot keys.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from millrace.operators.merging import MergeRule
from millrace.session import cached
from millrace.sinks import Batch, KeyedTable
from millrace.streaming.run import Run


def foreach_batch_with_state(
    run: Run,
    df: DataFrame,
    handler: Callable[[DataFrame, DataFrame, Batch], dict | None],
    name: str,
    *,
    rule: MergeRule,
    remember: Callable[[DataFrame], DataFrame] = lambda df: df,
    condense: Callable[[DataFrame], DataFrame] = lambda df: df,
    initial: DataFrame | None = None,
    laid_out_by: str | None = None,
    own_folders_only: bool = False,
    merged: bool = False,
) -> None:
    """Start a streaming query that calls `handler(new_df, state_df, batch)` for each micro-batch.

    `new_df` is the cached result of applying `condense` to the batch. `state_df` holds `remember(new_df)`
    from all previous batches. It may contain several rows per key, so filter it first, then merge it with
    `rule`. `initial` is processed once, as a batch of its own, before the stream starts. If `merged` is
    set, `remember(new_df)` must return one row per key and is stored as is.

    `handler` can avoid a full state scan in two ways. Filtering on the partition column `laid_out_by`
    prunes partitions; with `own_folders_only`, `state_df` is prefiltered to that column's non-null values
    in `new_df`. Also, any statistics `handler` returns are passed to its next call as keyword arguments.

    State is committed last, so a replayed batch either sees the same state as its first attempt
    or is skipped because it has already been committed.
    """
    state_table = KeyedTable(run.spark, run.folder(name).path, partition_by=laid_out_by)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        snapshot = state_table.parts.current()
        if snapshot.includes(batch):
            batch.skip(batch_df)
            return
        with cached(condense(batch_df)) as new_df:
            updates_df = remember(new_df)
            state_df = updates_df.limit(0)
            if state_table.parts.exists():
                state_df = state_table.parts.read()
                # Both branches materialize the cache, so Spark can broadcast a small batch and avoid a state shuffle.
                if own_folders_only:
                    partition_values = [
                        value
                        for (value,) in new_df.select(laid_out_by).distinct().collect()
                    ]
                    state_df = state_df.where(
                        state_df[laid_out_by].isin(partition_values)
                    )
                else:
                    new_df.count()
            stats = handler(
                new_df, state_df, batch, **snapshot.properties.get("figures", {})
            )
            state_table.upsert(
                updates_df, rule, batch, merged=merged, figures=stats or {}
            )

    if initial is not None:
        process_batch(initial, Batch("initial"))
    run.each_batch(df, process_batch, name)
