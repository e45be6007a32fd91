"""Jobs over a folder of tables: each reads its inputs, runs the operators
and returns (or writes) the result."""
