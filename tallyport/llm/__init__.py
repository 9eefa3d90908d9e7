"""Operators that prepare a text corpus for language model training. See this package's README.md.

All operators follow the same contract. Null text is treated as empty. Each input row, including
duplicates, produces one output row, and empty input produces empty output. Result columns are
appended and replace input columns of the same name; all other columns pass through unchanged.
"""
