"""Structured Streaming jobs that update the stored tables as new files arrive.

Each job takes a streaming DataFrame and returns its configured writer; ``arrivals.start`` runs it.
No job drops late data, and each can be stopped and restarted without losing or duplicating rows.
"""
