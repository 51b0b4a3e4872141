"""Operations on text corpora and embeddings used to prepare training data.

Each module holds one operator with a general interface; ``queries`` applies
the operators to whole stored tables.
"""
