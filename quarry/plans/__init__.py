"""Registered jobs, one module per workload. Each job takes (spark, data_dir)
and returns a DataFrame; SQL constants beside a job state its result in
plain SQL over the raw tables, for testing."""
