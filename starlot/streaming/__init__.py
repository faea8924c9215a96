"""Structured Streaming versions of the load and monitoring jobs.

Each job takes a stream of bronze rows and returns a writer to run with ``runner.run_available_now``
or ``runner.start_with_interval``. Corrections can arrive years late and must still be applied, so
no job sets an event-time watermark. Unbounded state is therefore kept in tables instead of Spark's
state store, and each micro-batch reads only the partitions it affects.
"""
