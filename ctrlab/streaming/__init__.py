"""Structured Streaming jobs: continuous cleaning, deduplication, hourly counts and scoring.

Every job writes through a checkpoint location, so a restart resumes from the last
committed micro-batch: file sinks commit each batch atomically through their log, and the
``foreachBatch`` sinks write each batch into its own ``batch_id=<n>`` folder with overwrite,
so a batch that is replayed after a failure replaces its own partial output.
"""
