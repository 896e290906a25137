"""Jobs over a folder of tables: each reads the tables it needs and returns a DataFrame."""
