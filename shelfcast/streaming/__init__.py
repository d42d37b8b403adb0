"""Structured Streaming jobs that update results incrementally as files arrive.

POS and stock data can arrive months late and often contain duplicates, so no job uses a watermark:
late rows are never dropped, and duplicates are counted once no matter when they arrive. Each job stores
its checkpoint next to its output and resumes from it after a restart without data loss or duplication.
"""
