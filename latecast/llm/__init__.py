"""Operators that turn a raw text corpus into training data for language models.

All operators drop rows with a null id and treat rows with the same id as one document (see
`latecast.llm.runtime.deduplicate_by_id`). They select only the columns they need, so extra columns never cause
name collisions.
"""
