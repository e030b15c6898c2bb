"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column,
and follow these rules unless documented otherwise:

* Null text is treated as an empty string. Text is never truncated, regardless of length.
* There is one output row per input row, even with duplicate rows or null or duplicate ids.
* Empty input produces an empty DataFrame with the usual output schema.
* Extra columns do not affect an operator. Any that share an output column's name are overwritten.

Nothing else in the library depends on this package.
"""
