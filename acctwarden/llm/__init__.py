"""Text-corpus operators for building language-model training data.

Each module holds one operator with a general interface and one function of
``(spark, root)`` that applies it to the whole tables below ``root``.  Nothing
outside this package imports it.
"""
