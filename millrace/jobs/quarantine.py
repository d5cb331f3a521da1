"""Jobs that quarantine invalid messages with their raw bytes and a reason, and recover them where possible."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, trim, when

from millrace import fleet
from millrace.functions.json_text import array_objects, is_json, json_kind, unquote
from millrace.jobs.loads import STATUS_COLUMNS
from millrace.messages import POSITION, union_with_source
from millrace.operators.envelopes import IS_BLANK, VALUE_TEXT, with_parsed_json
from millrace.schema import Array, Object, build_raw_schema
from millrace.session import cached
from millrace.sinks import Batch, BatchSink, StreamSink, Table, append_together
from millrace.sources import Topic
from millrace.streaming import Run

DEAD_LETTER_COLUMNS = (*POSITION, "msg_ts", "reason", "msg_key", "msg_value")

# Required payload type for each envelope format.
_PAYLOADS = {
    "flat": [],
    "list": [Array("payload", [])],
    "change": [Object("payload", [])],
}


def load_registrations_validated(
    run: Run, source: Topic, target: BatchSink, quarantine: BatchSink
) -> None:
    """Load registrations that have a device id. The rest go to `quarantine` as 'unreadable' or 'no_id'.

    Messages without a value are skipped.
    """
    reason = when(~col("readable"), "unreadable").when(
        coalesce(trim("device_id"), lit("")) == "", "no_id"
    )
    df = fleet.parse_registrations(
        run.read(source).where(f"NOT {IS_BLANK}"), keep_unreadable=True
    )
    columns = (*POSITION, *fleet.REGISTRATION.columns)
    _load_or_quarantine(run, df, columns, reason, target, quarantine, "registrations")


def load_status_validated(
    run: Run, source: Topic, target: Table, quarantine: Table
) -> None:
    """Load status reports and write malformed messages to `quarantine` for `recover_dead_letters`."""
    df = fleet.status_reports(run.read(source), keep_unreadable=True).withColumns(
        {"item_index": lit(0), "repair": lit(None).cast("string")}
    )
    reason = when(~col("readable"), "unreadable")
    _load_or_quarantine(
        run,
        df,
        (*STATUS_COLUMNS, "item_index", "repair"),
        reason,
        target,
        quarantine,
        "status",
    )


def recover_dead_letters(quarantine: Table, target: Table) -> None:
    """Move double-encoded or array-wrapped reports from `quarantine` to `target`.

    All other messages stay in quarantine. Rerunning adds no duplicates, even after an interruption.
    """
    folders = quarantine.current().folders
    dead_letters = quarantine.read(folders)
    with cached(repair_reports(dead_letters)) as reports:
        if reports.isEmpty():
            return
        already_recovered_df = target.read().where("repair IS NOT NULL")
        target.append(reports.join(already_recovered_df, list(POSITION), "left_anti"))
        quarantine.write(
            dead_letters.join(reports, list(POSITION), "left_anti"), replacing=folders
        )


def dead_letter_messages(
    run: Run, sources: Mapping[str, Topic], target: StreamSink
) -> None:
    """Collect dead letters from several topics. Each key of `sources` must be in `fleet.TOPIC_SCHEMAS`."""
    dead_letters = {
        name: find_dead_letters(run.read(topic), fleet.TOPIC_SCHEMAS[name])
        for name, topic in sources.items()
    }
    run.append(union_with_source(dead_letters), target, "dead-letters")


def find_dead_letters(messages: DataFrame, schema: fleet.TopicSchema) -> DataFrame:
    """Return non-blank messages that do not match the schema, as 'not_json', 'not_object' or 'bad_payload'."""
    payload_fields = _PAYLOADS[schema.envelope]
    reason = f"""CASE
        WHEN document IS NOT NULL THEN 'bad_payload' WHEN {is_json(VALUE_TEXT)} THEN 'not_object' ELSE 'not_json'
    END"""
    parsed_df = with_parsed_json(
        messages.where(f"NOT {IS_BLANK}"), build_raw_schema(payload_fields)
    )
    invalid_df = parsed_df.where(
        "document.payload IS NULL" if payload_fields else "document IS NULL"
    )
    return invalid_df.withColumn("reason", expr(reason)).select(*DEAD_LETTER_COLUMNS)


def repair_reports(dead_letters: DataFrame) -> DataFrame:
    """Extract status reports nested one level inside a JSON string or array. No heuristic repair is attempted."""
    is_json_string = f"{json_kind('text')} = 'string'"
    candidates = dead_letters.selectExpr(
        *POSITION, "msg_ts", f"{VALUE_TEXT} AS text"
    ).selectExpr(
        *POSITION,
        "msg_ts",
        f"if({is_json_string}, 'unquoted', 'unwrapped') AS repair",
        f"posexplode(if({is_json_string}, array({unquote('text')}), {array_objects('text')})) AS (item_index, msg_value)",
    )
    return fleet.status_reports(candidates).select(
        *STATUS_COLUMNS, "item_index", "repair"
    )


def _load_or_quarantine(
    run: Run,
    df: DataFrame,
    columns: tuple,
    reason: Column,
    target: BatchSink,
    quarantine: BatchSink,
    name: str,
) -> None:
    """Start a stream that writes rows with a null `reason` to `target` and the rest to `quarantine`."""
    is_rejected = col("reason").isNotNull()

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        valid_df = batch_df.where(~is_rejected).select(*columns)
        rejected_df = batch_df.where(is_rejected).select(*DEAD_LETTER_COLUMNS)
        with cached(batch_df):
            append_together(batch, (target, valid_df), (quarantine, rejected_df))

    # Cache raw bytes only for rejected messages.
    raw_columns = {
        column: when(is_rejected, col(column)) for column in ("msg_key", "msg_value")
    }
    run.each_batch(
        df.withColumn("reason", reason).withColumns(raw_columns),
        write_batch,
        f"validated-{name}",
    )
