"""Incremental loads of the indicator feed, the state extracts and the rejection report.

Each reads its source as a Structured Streaming file stream and keeps a
table that, once everything has been read, equals the batch analysis over
the whole source, whatever the batch split or order and across restarts.

Each load writes one changelog folder per micro-batch
(``changes/batch_id=N``, replaced if the batch runs again after a failure)
and the table is read as the newest row per key over the changelog.
Progress lives in the checkpoint folder, so a stopped
load resumes where it left off without losing or repeating rows.
"""
