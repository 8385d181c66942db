"""DataFrame -> DataFrame operators, grouped by subject.

Operators never collect user-level rows; every job is one lazy plan until a caller writes it.
"""
