"""Preparing text for language-model training: filters, scores, copies, mixing and token files.

Each module holds one operator over DataFrames and, beside it, the job that
applies it to a folder of tables. Operators name the columns they read, ignore
all others, and state in their docstrings what nulls, empty texts, repeated
rows and empty tables give.
"""
