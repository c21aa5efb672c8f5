"""DataFrame operators: cleaning, deduplication and reports.

Operators are lazy transformations of DataFrames; none collects or prints.
The learned models and the category affinity report first store their
(aggregated) input with ``DataFrame.checkpoint()`` in the shared checkpoint
folder, because several passes read it.
"""
