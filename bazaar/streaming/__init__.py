"""Structured Streaming jobs over the client event feed.

The feed arrives as Parquet files in a landing folder, in the order the
collector received the events.  Every job checkpoints its progress, so it can
be stopped at any point and restarted without losing or repeating output.
"""
