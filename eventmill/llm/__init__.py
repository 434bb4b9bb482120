"""Operators that prepare a text corpus for training a language model.

Nothing else in the library imports this package. All operators process texts of any length without
truncation and return an empty result for empty input. Row-wise operators add their output columns
to the input, overwriting columns of the same name; all other columns pass through regardless of
name. Each operator documents how it handles nulls, blank texts, ties and duplicate rows.
"""
