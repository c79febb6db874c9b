"""Column expressions shared by the operators. All are built-in Spark expressions, so
they run inside whole-stage generated code with no Python in the data path."""
