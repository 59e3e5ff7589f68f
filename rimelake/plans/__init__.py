"""Named queries: each takes a session and the lake's data directory and returns a DataFrame.

Queries apply the library's operators to the lake's tables and expose constants as keyword
parameters. Unless given a destination, they write to a scratch location in the shared checkpoint
directory.

Where a result can be expressed in SQL, a constant named after the query holds reference SQL in
DuckDB's dialect, over views named after the tables. Tests check each query against that SQL.
"""
