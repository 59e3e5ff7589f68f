"""Operators that prepare a text corpus for training language models.

Operators take and return DataFrames. Documents have the columns ``doc_id`` and ``text``; web pages
have ``page_id``, ``url`` and ``html``. Ids may be duplicated or null. Columns added by an operator
overwrite input columns of the same name, and all other columns pass through unchanged.

Nothing else in the library depends on this package.
"""
