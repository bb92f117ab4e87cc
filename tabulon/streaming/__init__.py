"""Structured Streaming jobs over arriving ratings, with SQL statements of their final
results beside them (``<job>.sql``)."""
