"""Operators that turn a raw text corpus into training data for language models.

All operators read documents from the columns ``doc_id`` (an integer) and ``text``, and follow these
conventions. See each operator's docstring for further details.

- Null text is treated as an empty string. Invalid UTF-8 bytes are replaced with U+FFFD.
- Texts are processed in full, regardless of length.
- Empty input produces an empty result with the usual schema.
- An input column with the same name as an output column is replaced. Other extra columns do not
  affect an operator, and filters pass all columns through unchanged.
"""
