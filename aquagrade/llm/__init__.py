"""Corpus preparation for language-model training: extraction, filtering, deduplication, mixing and tokenization.

Documents are rows with an integer `doc_id` and a string `text`. Throughout the package, null text is treated as
empty, null ids sort last, and texts are processed in full. Operators that return their input columns overwrite any
that share a name with an output column and pass the others through. The rest of the library does not use this package.
"""
