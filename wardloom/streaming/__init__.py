"""Structured Streaming jobs that incrementally update tables as files arrive.

Late events must be processed and duplicates detected regardless of delay, which rules out a watermark. A state
store without one would grow unbounded, so the jobs keep their state in partitioned tables instead
and read only the partitions that a batch affects.

Each job processes all available input and then returns its table. Rerun it with the same ``target`` to process
new input, or set ``poll_seconds`` to keep it running.
"""
