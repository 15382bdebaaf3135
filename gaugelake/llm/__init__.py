"""Operators that prepare text for training language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. All operators follow these rules:

- Null text is treated as empty, text is never truncated, and empty input produces empty output.
- Extra columns, regardless of name, are ignored by operators that report on documents and are
  passed through by those that filter or rewrite them.
- Operators that evaluate each text independently process every row, including rows with null or duplicate ids.
- Operators that compare documents require unique, non-null ids; see ``corpus.deduplicate_by_id``.
"""

from gaugelake.session import register_module_by_value

register_module_by_value(__name__)
