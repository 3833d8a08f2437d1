"""Operators that prepare text corpora for training language models.

Each module holds one operator over tables of documents, pages or messages;
`queries` applies every operator to a folder of tables with production
settings. Nothing outside this package imports it.
"""
