"""Operators that prepare text corpora for training language models.

The rest of the library does not import this subpackage or require its `tokenizers` and `xxhash` dependencies.

Unless documented otherwise, `documents` is any DataFrame with `doc_id` and `text` columns, and:

- null text is treated as an empty string, and text is never truncated;
- null and duplicate `doc_id` values are preserved: each input row is a separate document;
- reports ignore all other columns and filters pass them through, regardless of their names;
- empty input produces an empty result.
"""
