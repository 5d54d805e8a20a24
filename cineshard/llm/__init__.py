"""Prepare a text corpus for language model training: filtering, deduplication and packing.

Every operator takes a DataFrame of *documents* with an integer ``doc_id`` and a ``text`` column.
Unless documented otherwise, all operators handle edge cases the same way:

- Null text is treated as empty. Texts are never truncated, regardless of length.
- Ids may be null or duplicated. Every input row is a document and gets its own result.
- Other columns are ignored or passed through, regardless of their names.
- Empty input produces an empty result with the usual schema.

Most operators scan their input more than once, so pass a materialized table. A task needs memory
on the order of tens of times the size of its longest text.
"""

from cineshard.session import register_pickle_by_value

register_pickle_by_value(__name__)
