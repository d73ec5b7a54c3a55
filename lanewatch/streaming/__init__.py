"""Structured Streaming versions of the operators, and utilities to run and monitor them."""
