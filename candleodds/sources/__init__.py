"""Explicit schemas, readers for current and legacy file schemas, output tables and scratch space."""
