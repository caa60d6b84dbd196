"""Batch jobs.

Each job is a function that takes a Spark session and a data directory and returns a DataFrame. Jobs
that write results also take an `output` location. Jobs are short compositions of DataFrame
transformations, which are also public. Where a job can be expressed in SQL, the sibling module
`<name>_sql` provides a DuckDB reference query that the tests compare the job's result against.
"""
