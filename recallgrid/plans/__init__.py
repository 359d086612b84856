"""Jobs: each reads the recall tables from a folder and returns a DataFrame."""
