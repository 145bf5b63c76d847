"""Text corpus preparation for training: filtering, deduplication, mixing, archives and token files.

The operators take DataFrames with these columns, and ignore or pass through any others:

==========  ==========================================================
documents   ``doc_id`` (integer), ``text``, ``lang``, ``source``
pages       ``page_id`` (integer), ``url``, ``html``
benchmark   ``item_id`` (integer), ``text`` and, optionally, ``answer``
==========  ==========================================================

Nothing else in the library depends on this package.
"""
