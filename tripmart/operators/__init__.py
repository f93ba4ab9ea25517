"""DataFrame-to-DataFrame building blocks. They take column names as arguments and do no I/O."""
