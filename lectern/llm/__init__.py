"""Text corpus preparation for language-model training: filtering, deduplication and packing.

Operators take either `docs`, a DataFrame with `doc_id` (long) and `text`, or `pages`, one with `page_id`,
`url` and `html`. Extra columns may have any name: reports ignore them and filters pass them through
unchanged. Nothing else in the library depends on this package.
"""
