"""Query plans: each function takes a session and the folder holding the raw
tables and returns the query's DataFrame, composed from the operators."""
