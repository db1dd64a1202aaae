"""Structured Streaming jobs over the telemetry and expense topics.

Each job reads a topic (Kafka, or a folder of landed message files), cleans it with the
same operators as the batch jobs and writes through a checkpointed sink, so a restart
resumes the backlog without losing or repeating rows.
"""
