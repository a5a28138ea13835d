"""Column expressions. They work on one row at a time and never start a job."""
