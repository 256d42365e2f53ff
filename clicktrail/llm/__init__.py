"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator over a table of documents (`doc_id` bigint,
`text` string) or of web pages; `jobs` applies them to the tables of a folder.
"""
