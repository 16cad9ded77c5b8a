"""Operators that prepare documents for language-model training.

Each module holds one operator over a documents table ``(doc_id, text, ...)`` or a
pages table ``(page_id, url, ...)``; ``queries`` applies them to a folder of tables.
"""
