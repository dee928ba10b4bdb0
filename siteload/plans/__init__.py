"""Compositions of operators: the loads and the reports over landed files."""
