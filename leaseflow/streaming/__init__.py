"""Structured Streaming versions of the export cleaning and payment jobs.

Every stream keeps its progress in a checkpoint folder, so stopping and
restarting resumes at the first unprocessed file without losing or repeating
a line. Sinks are exactly-once: file sinks commit through their metadata log,
and ``foreachBatch`` sinks replace the output partition of the batch id they
are given, so a replayed batch rewrites the same rows.
"""
