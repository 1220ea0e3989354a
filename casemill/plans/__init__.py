"""The service desk's jobs: the only part of the library that knows its tables and columns.

A job takes a session and the folder of the input tables, and returns a table. Jobs that publish something also take
a :class:`casemill.sources.store.Store`; without one they publish under a new folder in the shared working space.
Each ``*_sql`` module restates the results of the module beside it in DuckDB SQL, for the tests to compare with.
"""
