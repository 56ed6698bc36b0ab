"""Reports and warehouse jobs composed from the operators.

Functions take a ``Star`` (or single tables) and return lazy DataFrames.
Where a report's result can be stated in SQL, the module keeps that SQL
(DuckDB dialect, over the stored tables as views of the same names) as a
``*_SQL`` constant beside the function; the tests compare the two.
"""
