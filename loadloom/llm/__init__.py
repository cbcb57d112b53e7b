"""Turn a text corpus into training data for language models.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- each row is a document, so identical rows are duplicate documents;
- a NULL text is treated as empty, and a NULL ``doc_id`` sorts last;
- other columns pass through, but a column added by the operator overwrites any with the same name;
- empty input produces an empty result with the usual schema;
- texts are never truncated, so task memory scales with the longest document.

Nothing else in the library depends on this package.
"""
