"""Streaming jobs over trip messages, the live trip feed and keyed records.

Each job takes a stream and a ``Warehouse`` and returns a ``StreamJob``, which can run continuously
(``follow``) or process the available data and stop (``drain``). Checkpoints are stored in the
warehouse with the job's tables, so a restarted job resumes without data loss or duplicates.
"""
