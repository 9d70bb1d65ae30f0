"""Schedulable batch jobs composed from operators, models, sources and sinks."""
