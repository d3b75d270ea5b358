"""Preparation of language-model training data: cleaning, de-duplication, mixing, formatting and packing.

Every operator takes DataFrames and returns a DataFrame. Functions whose names
end in ``_tables`` apply an operator to the Parquet tables of one folder.
"""
