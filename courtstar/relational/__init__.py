"""Normalisation of cleaned wide-format matches into the five tables of the relational model."""
