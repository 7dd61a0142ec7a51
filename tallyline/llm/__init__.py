"""Preparing text for language-model training: extraction, filters, de-duplication, packing and output.

Nothing outside this subpackage imports it.
"""
