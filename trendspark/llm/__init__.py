"""Operators that prepare a text corpus for training language models.

Every operator takes a ``documents`` frame (``doc_id``, ``text``, ``lang``,
``source``, ``n_chars``; further columns are ignored or carried along) and is
used through ``trendspark.llm.jobs``, whose functions take ``(spark, data_dir)``.
"""
