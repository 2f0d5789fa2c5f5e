"""Whole jobs over a folder of tables: read, run the operators, write results."""
