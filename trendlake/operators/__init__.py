"""DataFrame-to-DataFrame operators: flatten, keyed relational steps and reports."""
