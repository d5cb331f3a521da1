"""Jobs that write to tables and topics.

A streaming job takes a `Run`, which defines its checkpoint location, followed by its sources and targets,
and starts its streaming queries in that run. A batch job takes a SparkSession instead and blocks until done.
"""
