"""Operators that turn raw documents and conversations into training data for language models.

Documents have the columns `doc_id`, `text`, `lang` and `source`. Unless documented otherwise:

- An operator returns one row per input row: the input columns listed in `keep`, then its output
  columns. An output column replaces a kept column of the same name; other columns are ignored.
- Its filter variant (`drop_*`) returns the rows that pass, with all columns unchanged.
- Text is never truncated. Null text is treated as empty, and invalid UTF-8 is decoded as U+FFFD.
- Null and duplicate ids are passed through, and empty input produces empty output.
"""
