"""End-to-end jobs that read inputs, compose operators, and validate and write the results."""
