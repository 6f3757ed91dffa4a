"""Column expressions shared by the operators: HTTP, HTML, URLs and probes."""
