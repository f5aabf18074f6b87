"""Structured Streaming versions of the reports, the latest-version table and the CSV load.

Every stream reads files as they land in a folder, keeps its progress in a
checkpoint folder so that a restart neither loses nor repeats input, and publishes
through ``foreachBatch`` into epoch-numbered folders that a replayed batch
overwrites rather than duplicates.
"""
