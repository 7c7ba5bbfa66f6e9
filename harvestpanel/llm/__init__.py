"""Jobs that turn raw web text into training data for language models.

Each module holds one operator on DataFrames of documents, pages or vectors.
All of them work on every row and on whole texts, and replace input
columns that have the name of a column they add.
"""
