"""Text corpus preparation for language model training: scoring, filtering, deduplication, formatting and mixing.

Operators read only the columns they specify, so other columns may have any name. Unless documented otherwise, null
text is treated as empty, IDs may be null or duplicated, and an empty input produces an empty result.
"""
