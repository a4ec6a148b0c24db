"""Text operators that prepare training corpora for language models.

Each module holds one operator as a DataFrame function plus the job that applies it to the
``documents``, ``embeddings`` or ``conversations`` table of a folder.
"""
