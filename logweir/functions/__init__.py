"""Column expressions. None of them raises on bad data or depends on the session time zone."""
