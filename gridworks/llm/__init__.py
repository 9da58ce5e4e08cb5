"""Jobs that prepare text, page and embedding tables for model training.

Every operator takes DataFrames, names the columns it reads as arguments and
returns a new DataFrame with only the columns it documents, so further columns of
the input, whatever their names, never matter. ``queries`` applies each operator to
the stored tables.
"""
