"""Structured Streaming jobs that incrementally update tables as files arrive.

The jobs accept arbitrarily late data, so they set no watermark. Each stores its checkpoint alongside
its tables and writes idempotently, which gives exactly-once results across restarts.
"""
