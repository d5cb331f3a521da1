"""Start, checkpoint and supervise streaming queries."""

from millrace.streaming.run import Run
from millrace.streaming.supervision import StreamFailed, StreamReport

__all__ = ["Run", "StreamFailed", "StreamReport"]
