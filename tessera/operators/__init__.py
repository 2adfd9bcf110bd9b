"""Relational operators of the four job families, as DataFrame-to-DataFrame functions."""
