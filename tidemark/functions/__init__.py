"""Column expressions. Invalid input returns null, regardless of ANSI mode and session time zone.

Only ``components`` and ``vectors`` run Python on executors, for the linear algebra that Spark SQL lacks.
"""
