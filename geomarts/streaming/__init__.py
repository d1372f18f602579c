"""Streaming jobs that update stored tables as files arrive in the staging folder.

Rows can arrive arbitrarily late and must still be processed, so no watermarks are used. Each
micro-batch is merged into a stored table idempotently, which together with the stream's
checkpoint gives exactly-once semantics.
"""
