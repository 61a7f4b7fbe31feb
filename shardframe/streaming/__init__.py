"""Structured Streaming jobs: raw lines or documents arriving as files in a folder.

The city search and the mixed-relation join use Spark's file sink, which commits each micro-batch
exactly once through its own log. Streams that append to existing layouts or tables store each
micro-batch as a load (:mod:`shardframe.operators.storage`), which a repeated batch replaces.
"""
