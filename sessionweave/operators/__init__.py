"""DataFrame-to-DataFrame transforms: the session rule, hot-group slicing and the reports' logic."""
