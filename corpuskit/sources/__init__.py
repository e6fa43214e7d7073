"""Table readers with declared schemas, calendars, page fetching and generated matrices."""
