"""Streaming jobs that update tables incrementally as files arrive.

Rides can arrive months late and must still be counted, so no job uses a watermark. To avoid
unbounded state store growth, state is kept in the job's own table: each micro-batch is
aggregated and merged into the affected partitions. Only daily or monthly aggregates use Spark's
state store. Every job resumes where it left off when restarted with the same ``output_dir``.
"""
