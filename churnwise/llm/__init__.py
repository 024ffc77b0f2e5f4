"""Operators for preparing language-model training text: filters, de-duplication,
tokenizing and packing of document and page tables."""
