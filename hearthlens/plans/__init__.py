"""Reports and analyses over sales tables, and the jobs that run them."""
