"""Column expressions: text cleaning, numbers, statuses, file names and months."""
