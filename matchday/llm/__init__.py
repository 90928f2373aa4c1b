"""Jobs that prepare text corpora for training language models.

Each module holds one operator with its own interface; :mod:`matchday.llm.queries`
applies them to a folder of corpus tables (``documents``, ``benchmark``, ``labels``).
"""
