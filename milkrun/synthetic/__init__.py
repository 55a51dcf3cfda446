"""Synthetic data of any size with known faults, deterministic for a given seed on any cluster."""
