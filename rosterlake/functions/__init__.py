"""Column expressions using built-in Spark functions, independent of the session time zone and ANSI mode."""
