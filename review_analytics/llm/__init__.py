"""Preparing a text corpus for language-model training: filters, scores, joins and token files."""
