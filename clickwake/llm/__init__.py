"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents and return it with result columns added. They all follow
these rules:

* Each input row produces one output row, so empty input gives empty output and duplicate rows
  give duplicate results. Only the filtering functions remove rows.
* A result column replaces an input column of the same name. All other columns pass through
  unchanged, regardless of their names, types and nulls.
* Each text is processed whole. Task memory scales with the longest document, not the corpus size.
"""
