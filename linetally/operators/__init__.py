"""DataFrame transformations that compute statistics over lines of text.

Operators share column conventions: *lines* have a ``line``, *phrases* a ``phrase``, *words* a
``word`` and *counts* a ``word`` and a ``count``. Corpus lines also have the unique key
``(file_id, line_no)``, and *files* is a catalogue with one row per ``file_id``.
"""
