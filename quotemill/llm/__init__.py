"""Operators that prepare text for training language models.

Nothing else in the library depends on this subpackage. Executors need the zstandard and tokenizers
packages in addition to NumPy and PyArrow.
"""
