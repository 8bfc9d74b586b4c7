"""Prepare a corpus for language model training: filter, deduplicate, decontaminate and mix.

All operators share the same contract. They return one row per input row and append their output
columns, replacing any input column with the same name. Empty input produces empty output. Each row
is treated as a separate document, even if its id is null or duplicated.
"""
