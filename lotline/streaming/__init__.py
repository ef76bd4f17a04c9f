"""Structured Streaming jobs for incoming deeds and files.

Deeds are recorded weeks and sometimes decades late, and none may be dropped, so no job uses a watermark.
Each job stores its checkpoints and tables under one directory, and produces the same result regardless of
arrival order, batch size or number of restarts.
"""
