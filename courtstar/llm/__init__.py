"""Text corpus preprocessing for language model training.

The operators take a DataFrame with an integer id and a text column. Nothing else in the library
depends on this package.
"""
