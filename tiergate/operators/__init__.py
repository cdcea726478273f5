"""Generic DataFrame operations, independent of the sales domain."""
