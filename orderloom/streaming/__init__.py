"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame and an output folder, stores its checkpoint
under that folder and returns the running query. By default it processes the available data and
stops; with ``every="5 minutes"`` it keeps running. Restarting on the same folder resumes from the
checkpoint. No job sets a watermark, because records can arrive months late and must still count.
"""
