"""The data contract and the checks, profiles and monitors built on it."""
