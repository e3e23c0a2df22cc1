"""Column expressions shared by the operators (rounding, cards, grading, event time)."""
