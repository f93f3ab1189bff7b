"""Operators that turn a text corpus into training data for language models.

Nothing else in the library depends on this package. The package's ``README.md`` lists the operators;
``queries`` applies each one to a directory of tables with the production parameters.

Unless documented otherwise, a document table has ``doc_id`` and ``text`` columns, null text is treated as empty,
every row is a document even if its ID is null or duplicated, and empty input produces empty output.
Operators select the columns they need, so other columns may have any names.
"""
