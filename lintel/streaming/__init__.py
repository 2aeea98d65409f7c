"""Structured Streaming jobs that incrementally update tables as files arrive.

Each call processes the files added since the last call with the same `output_dir` and returns
the updated table. No watermarks are used, so duplicates are dropped and late rows are counted
regardless of how late they arrive.
"""
