"""Composed jobs: the whole segmentation and the reports built on it."""
