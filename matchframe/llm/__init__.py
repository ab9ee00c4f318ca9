"""Training-data operators: cleaning, deduplicating and tokenizing text corpora.

Every operator takes a DataFrame and returns one; ``queries`` holds one thin
``(spark, tables_root)`` job per operator over the corpus tables.
"""
