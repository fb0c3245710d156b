"""Jobs that turn a large text corpus into language-model training data.

Each module holds one operator over DataFrames; ``queries`` applies them to the tables of
an input folder.
"""
