"""Composite jobs: each reads the tables of a data folder and runs operators."""
