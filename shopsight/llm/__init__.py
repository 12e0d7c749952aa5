"""Jobs that prepare a text corpus for training language models.

Each module holds one operator with its own general interface and a ``run_*``
function that applies it to a whole table of a folder, ``(spark, folder)``.
"""
