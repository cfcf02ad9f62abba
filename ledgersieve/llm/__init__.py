"""Text corpus preparation for language-model training: scoring, cleaning, formatting and packing.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. Unless an operator states
otherwise, null text is treated as empty, texts are not truncated, empty input gives an empty
result, and other columns are never read, regardless of name. Filters pass them through unchanged.
"""
