"""Operators that turn a text corpus into training data for language models.

They take DataFrames and are independent of the lake: nothing else in the library imports them.
Unless an operator documents otherwise:

- Each input row is a separate document, even if its id is null or duplicated.
- Null text is treated as an empty string.
- Columns the operator does not specify are never read, regardless of their names.
- Empty input produces an empty result with the usual output schema.
"""
