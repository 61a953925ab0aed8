"""Readers and writers: the landing catalogue, sample tables, raw JSON recordings and the live feed."""
