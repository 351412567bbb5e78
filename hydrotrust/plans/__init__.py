"""Runnable jobs.  Each takes a session and the folder of input tables.

A job reads the tables it needs with their declared schemas, composes the
operators and returns the result DataFrame; jobs that publish a table also
write it (under ``output``, or a fresh folder below the session's checkpoint
folder) and return what was written.
"""
