"""Entry points that run each job and report with default settings, given a session and a directory of standard tables.

The input directory is never modified. Job output goes to a new directory in the shared scratch space; call
`tastegrid.plans` or `tastegrid.streaming` to choose the output location. Each module has a companion `<module>_sql`
with equivalent DuckDB SQL, which the tests use as the reference implementation.
"""
