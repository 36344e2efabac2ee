"""Column expressions shared by the operators: money, periods and text."""
