"""Streaming jobs that watch an inbox folder and incrementally update a table as files arrive.

No job uses a watermark: duplicate and late rows can reach the fetch log weeks later, and no row may be
dropped or double-counted as a result.
"""
