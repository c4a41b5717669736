"""DataFrame operators.  Each takes DataFrames (and plain parameters) and
returns a DataFrame; none reads the clock, collects rows or knows where its
inputs came from."""
