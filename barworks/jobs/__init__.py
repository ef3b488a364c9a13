"""Ready-to-run jobs: each takes a session and the folder holding the input
tables and returns the job's result as a DataFrame.

Where the result can be stated in SQL, the module also carries that SQL as a
constant next to the job, written for DuckDB over the same tables (as views
named after the tables); the test suite compares the two.
"""
