"""Report plans: functions from a :class:`~tillroll.sources.tables.RetailTables` to a DataFrame."""
