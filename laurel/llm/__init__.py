"""Preparing text corpora for training language models: cleaning, deduplication and token tables.

Every operator takes a DataFrame of documents (`doc_id`, `text` and any other columns) and runs as Spark jobs;
`laurel.llm.queries` applies each one to the `documents` table of a folder.
"""
