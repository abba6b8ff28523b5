"""Streaming jobs that ingest files from landing directories.

Each job stores its tables and checkpoint in `out_dir`. When restarted with the same directory, it
resumes from the checkpoint: Spark replays an uncommitted batch with the same ID, and table writes
are idempotent per batch ID. By default a job processes all available files and returns its stored
result; with a trigger `interval` such as "1 minute", it keeps polling the directory instead.

Stateful jobs accept `state_partitions`, which defaults to the session's shuffle partition count.
Spark fixes that number on the first run and never adapts it to the data.
"""
