"""Predefined queries over a directory of input tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write or publish data use a new scratch store in the cluster's shared directory and return the data
read back from it. To use a persistent store, call ``tidemark.jobs`` or ``tidemark.streaming`` directly.
"""
