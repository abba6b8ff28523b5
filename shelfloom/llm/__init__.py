"""Operators that prepare a text corpus for training language models.

Unless its docstring says otherwise, an operator returns every input row once, repeated rows and
rows with a null id included, and reads a null text as an empty one. It replaces an input column
that has the name of one of its outputs and leaves all others alone. An empty table gives an empty
result. Texts are always processed whole.

Nothing else in the library imports this package.
"""
