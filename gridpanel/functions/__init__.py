"""Column expressions shared by the jobs. They take column names or SQL expression strings."""
