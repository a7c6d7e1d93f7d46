"""Structured Streaming jobs.

Every ``start_*`` function takes a stream and an output location, stores its checkpoint there and
returns the running query. When restarted with the same location, it resumes from the checkpoint
without losing or duplicating rows. With an ``interval`` it polls indefinitely; without one it
processes the available data and stops.

Late rows are never dropped, so no job uses a watermark. Jobs persist their state in stored tables;
only the call outcomes job uses Spark's state store, to look up each call's partition.
"""
