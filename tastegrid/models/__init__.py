"""Recommenders and their trainers. A fitted model is a set of DataFrames; no per-user state is held on the driver."""
