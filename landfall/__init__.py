"""Landfall predicts where a travel site's new users will book their first trip, on Spark."""

__version__ = "0.2.0"
