"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column (or of pages
with `page_id`, `url` and `html`). They select only the columns they need, so extra input columns
never cause name collisions. Text offsets are in code points, and end offsets are exclusive.
"""
