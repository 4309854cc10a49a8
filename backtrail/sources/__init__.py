"""Reading the input tables, staging intermediate results and publishing outputs."""
