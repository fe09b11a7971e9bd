"""Lazy DataFrame operators: every function takes and returns DataFrames and
leaves execution to Spark."""
