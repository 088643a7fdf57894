"""Streaming jobs.

Reviews can arrive months late and must still be counted, so no watermark can finalize a result. Spark's state
store is used for deduplication; results are persisted in tables, with each write tagged by its micro-batch
ID. A batch that is retried after an interruption skips the writes it already committed, which gives
exactly-once semantics.

A job streams files from a source directory if given one, and otherwise replays a table from `data_dir`.
It processes all available data and returns the result table; with `keep_running` it waits for new data.
"""
