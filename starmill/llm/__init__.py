"""Text corpus preprocessing for language model training.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``; ``build_style_tree`` takes web pages.
Unless documented otherwise, each operator

- returns every input row, including duplicates, with its output columns added. An input column of the same name is
  overwritten; all other columns pass through without affecting the result, regardless of their names;
- processes each text in full, without truncation, and treats null text as an empty string;
- returns an empty DataFrame with the usual schema for empty input.

If an operator takes a ``Scratch``, the returned DataFrame reads from it, so the ``Scratch`` must outlive the result.
"""
