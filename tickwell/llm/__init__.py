"""Preparation of text corpora for language models: filtering, deduplication, mixing,
tokenisation, archives and vector search, each as Spark jobs over whole tables."""
