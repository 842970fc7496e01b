"""Structured Streaming versions of the batch loads, for files that land continuously.

Every job reads a streaming DataFrame or a landing directory, stores its tables and checkpoint in a
warehouse, and can be stopped and restarted at any point without losing or duplicating rows. No job drops
late data or depends on the order in which files arrive.
"""
