"""Text corpus preprocessing for language model training.

The operators take documents with a unique ``doc_id`` and a ``text``. Unless documented otherwise:

- null text is treated as empty, and malformed UTF-8 is decoded with replacement characters;
- rows with a null ``doc_id`` produce no result, and duplicate rows get the same result as one row;
- extra columns are ignored regardless of name, and filters pass them through unchanged;
- texts are never truncated, and empty input produces empty output.

Nothing else in tillstar imports this package.
"""
