"""Structured Streaming jobs that keep results current as data arrives.

Every job reads a folder of Parquet files as a stream, keeps its progress in a
checkpoint folder (so a stopped job resumes where it stopped), and writes its
output so that a replayed micro-batch can never be counted twice: either
through Spark's exactly-once file sink, or by tagging appended rows with their
batch id and resolving replays when the result is read.  ``trigger_once``
runs until every file present has been processed, then stops.
"""
