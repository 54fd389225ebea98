"""Preparation of text corpora for training language models: language filtering, near-duplicate
removal, benchmark decontamination, licence scans, page text extraction and sequence packing.

Nothing else in the library imports this subpackage.
"""
