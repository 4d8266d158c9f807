"""Text corpus preparation for language model training: filtering, deduplication, redaction and mixing.

Nothing else in the library depends on this package. Its README describes each operator.
"""
