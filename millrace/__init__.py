"""Millrace loads JSON message streams into tables and topics with Spark Structured Streaming."""

__version__ = "0.1.0"
