"""Cleaning, layout and data-quality operators over the warehouse relations."""
