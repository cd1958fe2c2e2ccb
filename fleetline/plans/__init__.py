"""End-to-end jobs and the named analytical queries.

Each public job function takes ``(spark, root)``, where ``root`` is the
folder holding the raw tables, and returns a DataFrame.  Jobs that
materialise tables create a fresh ``Workspace`` under the shared folder.
"""
