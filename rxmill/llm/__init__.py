"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents (``doc_id``, ``text``) or pages (``url``), and follow these
conventions unless documented otherwise:

* Null text is treated as an empty string, and empty input produces empty output.
* Each input row produces one output row, even with duplicate rows, duplicate ids or null ids.
* Other columns pass through. An output column overwrites an input column of the same name.
* Results do not depend on row order or partitioning.

Nothing else in the library imports this package.
"""
