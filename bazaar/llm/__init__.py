"""Preparation of text corpora for training language models.

One module per job: each takes DataFrames with an integer ``doc_id`` and a
``text`` column (more columns are allowed and ignored or carried along), and
each has a report function ``(spark, base_dir)`` that runs it over the
``documents`` table below ``base_dir``.
"""
