"""DataFrame transformations. None of them writes to a table; see ``airtally.plans`` for the jobs."""
