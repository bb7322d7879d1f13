"""Column expressions, and the few array kernels that run inside tasks."""
