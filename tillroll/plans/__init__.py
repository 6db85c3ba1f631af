"""Jobs: each reads tables, runs operators and returns (or stores) a DataFrame."""
