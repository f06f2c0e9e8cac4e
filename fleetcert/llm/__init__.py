"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface; ``jobs`` applies
them to the stored tables. The rest of the library does not depend on this
subpackage.
"""
