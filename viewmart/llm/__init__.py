"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this package. Document operators take a ``Corpus``,
which centralizes the handling of null ids, duplicate rows and extra columns. ``jobs`` applies
each operator to a directory of tables.
"""
