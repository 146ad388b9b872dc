"""Operators for preparing language-model training data.

Each module holds one operator with a general interface (columns or DataFrames in, real outputs
back) and a ``run_*`` query of ``(spark, data_dir)`` that applies it to a whole table.
"""
