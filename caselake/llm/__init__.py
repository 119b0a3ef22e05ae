"""Text corpus preparation for language-model training: filtering, deduplication, search, tokenization and packing.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Unless an operator documents otherwise:

- every row is a document, including duplicate rows and rows with a null id;
- null text is treated as empty, and texts of any length are processed without truncation;
- other columns pass through, except that an output column replaces an input column of the same name;
- empty input produces empty output.
"""
