"""Readers, loaders and writers: the only modules that touch storage."""
