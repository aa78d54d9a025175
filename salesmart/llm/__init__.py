"""Text corpus preprocessing for language model training.

Operators take *documents*: any DataFrame with an integer ``doc_id`` and a string ``text``. Operators that return
documents preserve all other columns, but overwrite any input column with the same name as a column they add.
"""
