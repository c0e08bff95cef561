"""Column-level building blocks: each turns columns into a column and runs no job."""
