"""Readers and writers of landed tables and stored datasets."""
