"""A Spark warehouse for the demands and verification requests that law firms are invoiced for."""

__version__ = "0.1.0"
