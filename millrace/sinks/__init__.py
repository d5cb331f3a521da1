"""Sinks that streams write to."""

from millrace.sinks.console import Console
from millrace.sinks.external import DorisTable, KafkaSink
from millrace.sinks.keyed import KeyedTable
from millrace.sinks.parquet import ParquetSink
from millrace.sinks.sink import Batch, BatchSink, KeyedSink, StreamSink, append_together
from millrace.sinks.table import Table

__all__ = [
    "Batch",
    "BatchSink",
    "Console",
    "DorisTable",
    "KafkaSink",
    "KeyedSink",
    "KeyedTable",
    "ParquetSink",
    "StreamSink",
    "Table",
    "append_together",
]
