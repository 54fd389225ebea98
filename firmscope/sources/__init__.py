"""Readers and writers: the declared panel schema, the lexicon, CSV edges."""
