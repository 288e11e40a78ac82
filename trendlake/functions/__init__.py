"""Column expressions shared by the operators: stamps, rounding, correlation, labels, calendar."""
