"""Preparing text corpora for language-model training: one module per operator.

Every operator takes DataFrames and plain parameters and returns a DataFrame.
The functions that take ``(spark, folder)`` apply an operator to a whole
source table with production parameters.
"""
