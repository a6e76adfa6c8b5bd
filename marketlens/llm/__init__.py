"""Preparing text corpora for training language models: each module is one operator.

Operators take DataFrames and return DataFrames or Columns; ``jobs`` applies
them to a folder of parquet tables.  Nothing else in the library imports this
package.
"""
