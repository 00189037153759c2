"""Text and embedding operators that prepare a corpus for training language models.

Each module holds one operator with a general interface and a thin job
``(spark, data_dir) -> DataFrame`` that applies it to a whole table.
"""
