"""Streaming jobs that incrementally update stored results as export files arrive.

Exports can arrive many weeks late and must still be processed, so no stream uses a watermark.
"""
