"""Column expressions shared by the operators; all built-in Spark functions."""

from deptrail.functions.names import name_key
