"""Operators that turn a raw document collection into training data.

Every operator takes DataFrames and column names and returns a DataFrame;
``jobs`` holds ready-made jobs over a folder of tables.
"""
