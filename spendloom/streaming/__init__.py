"""Structured Streaming jobs that update stored tables incrementally as exports and feed records arrive.

Jobs keep keyed state in Spark's state store, so a micro-batch touches only the keys it contains and never reads the
job's own output. A restatement can arrive months late and must still be applied, so there is no watermark and the
state is kept on disk. It is checkpointed with the stream, which makes the results exactly-once across restarts.
"""
