"""Text preprocessing for language model training: cleaning, scoring, deduplication and packing.

Operators take a DataFrame with an integer `doc_id` and a `text` column. They select only the
columns they need, so extra columns never cause name collisions, and they treat null text as empty.
"""
