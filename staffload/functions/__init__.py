"""Column expressions shared by the operators: calendar, text, intervals, status."""
