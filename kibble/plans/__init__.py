"""Compositions of operators: catalog, locations, customers and orders."""
