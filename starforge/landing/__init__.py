"""Files that land in the lake, as a table of ``file_id``, ``path``, ``landed_at`` and ``content``.

A ``file_id`` identifies a single write of an object. Duplicate deliveries are counted only once.
"""
