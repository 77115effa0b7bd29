"""Operators that turn a web crawl into training data: filter, deduplicate, decontaminate, count, pack and shard.

Document operators read the ``doc_id`` (integer) and ``text`` columns and ignore all others, regardless of
their names. Unless documented otherwise:

- null text is treated as an empty string;
- every input row gets its own result, even with duplicate rows or ids;
- a null ``doc_id`` sorts last;
- empty input produces an empty result with the usual schema;
- text is never truncated: a task needs memory of tens of times its longest text, and each text is limited to 2 GB.
"""
