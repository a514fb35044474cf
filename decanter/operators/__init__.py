"""DataFrame -> DataFrame operators. Each composes built-in Spark operations."""
