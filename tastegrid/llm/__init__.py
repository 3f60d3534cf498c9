"""Text corpus preparation for language models: extract, filter, deduplicate, search, mix and tokenize.

The operators take and return DataFrames. `queries` applies each of them to a directory of standard tables. The rest of
the library doesn't depend on this package.
"""
