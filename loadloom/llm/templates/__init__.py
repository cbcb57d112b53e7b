"""A small sandboxed, Jinja-style template language for chat formats.

``{{ value }}`` outputs a value, ``{# ... #}`` is a comment, and a ``-`` just inside a tag strips the adjacent
whitespace. The statements are ``if``/``elif``/``else``, ``set``, ``for`` and ``generation``, which marks
the text that a model is trained to generate. Expressions support literals, lists, field access, indexing,
``+ - % ~``, comparisons, ``in``, ``and``, ``or``, ``not``, ``a if b else c`` and filters.

A template has exactly one top-level ``{% for message in messages %}`` loop and accesses the conversation only
through it, so a conversation of any length can be rendered in independent chunks. Function calls, imports and
Python attribute access are not supported, so a template can read only the values passed to it.
"""
