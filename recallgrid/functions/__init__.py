"""Column-level functions: grading, text rules, folding, JSON."""
