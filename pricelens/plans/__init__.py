"""Composed jobs: full runs, analysis of stored layers and reanalysis."""
