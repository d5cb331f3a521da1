"""Source topics. All produce rows with `millrace.messages.MESSAGE_SCHEMA`, in streaming or batch mode."""

from millrace.sources.archive import ArchivedTopic
from millrace.sources.files import FileTopic
from millrace.sources.kafka import KafkaTopic
from millrace.sources.topic import Topic

__all__ = ["ArchivedTopic", "FileTopic", "KafkaTopic", "Topic"]
