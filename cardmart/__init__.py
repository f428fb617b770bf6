"""A card-transaction warehouse for credit cooperatives, built on PySpark."""

__version__ = "0.1.0"
