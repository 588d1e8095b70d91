"""Text preprocessing for language model training: extraction, scanning, scoring, deduplication, mixing and packing.

Operators take and return DataFrames. They select only the columns they need, so other input columns
never cause name collisions; `keep` lists the input columns to pass through to the result.
Null text is treated as empty, and an empty input produces an empty result. `queries` applies each
operator to a directory of tables.
"""
