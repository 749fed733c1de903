"""Text operators for preparing large language-model training corpora.

Each module holds one operator on DataFrames of documents; ``jobs`` applies
them to a folder of tables. Nothing else in the library imports this package.
"""
