"""Generic DataFrame operators used to build the jobs, independent of the waste tables."""
