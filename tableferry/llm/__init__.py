"""Text corpus preparation for language model training: scanning, scoring, filtering, mixing and tokenizing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Reporting operators
return ``doc_id`` plus their own output columns; filters return the input columns unchanged.
Vector operators take ``vec_id`` and ``embedding`` instead. Inputs may always include extra columns
with any name. The rest of the library does not depend on this package.
"""
