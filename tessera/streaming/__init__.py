"""Structured Streaming jobs: continuous ingest and live reports.

Sources are landing folders that receive export files (Parquet or headed CSV) as they
arrive. Progress lives in a checkpoint folder, so a stopped job resumes where it left off.
The live result tables are written by ``foreachBatch`` as one change set per micro-batch,
keyed by batch id, so a replayed batch overwrites itself instead of adding twice.
``current_view`` combines the change sets of every key.
"""
