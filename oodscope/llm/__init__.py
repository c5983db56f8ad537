"""Operators that prepare text, pages and vectors for training language models.

Every operator takes and returns DataFrames. The last function of each module
applies its operator to the tables under a data root. Nothing else in
`oodscope` imports this subpackage.
"""
