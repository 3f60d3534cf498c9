"""Column expressions and NumPy helpers shared by the Arrow kernels."""
