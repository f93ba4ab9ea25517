"""Column expressions shared by the batch and streaming jobs. They do no I/O."""
