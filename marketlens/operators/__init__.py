"""DataFrame-to-DataFrame operators that the jobs compose."""
