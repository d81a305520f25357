"""Operators that turn a corpus of documents into training data for language models.

All operators take a DataFrame with an id column and a text column, and handle edge cases consistently:

- Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD. Text is never truncated.
- Ids may be duplicated or null. When the smallest id is selected, nulls sort last.
- Every input row is counted, so repeated rows are treated as duplicates. Empty input produces empty output.
- When input columns are passed through, an added column overwrites any input column with the same name.
"""
