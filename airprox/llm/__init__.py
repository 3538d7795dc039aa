"""Text corpus preprocessing for language-model training.

Documents are rows with an integer `doc_id` and a `text` column. Operators that add columns overwrite those of the same
name and preserve all others. Nothing else in the library imports this package.
"""
