"""Text-corpus operators: extraction, filtering, deduplication, tokens and archives.

Every operator takes and returns DataFrames; Spark partitions and shuffles the rows, and numpy
works on one bounded batch at a time inside the tasks.
"""
