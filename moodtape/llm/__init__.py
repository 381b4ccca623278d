"""Text corpus preprocessing for language model training.

Operators take a DataFrame with a string ``text`` column. Those that compare documents also require
a bigint ``doc_id`` column. Unless documented otherwise, all operators follow these conventions:

- Null text is treated as an empty string, and texts are processed without truncation.
- Each input row produces its own result, including duplicates and rows with a null ``doc_id``.
- Empty input produces an empty result with the usual schema.
- Other columns are passed through, restricted to those in ``keep`` if specified. An output column
  overwrites an input column of the same name.
- A word is a sequence of characters other than space, tab and the ASCII line and page breaks.

Nothing else in the library depends on this subpackage.
"""
