"""Sketches and sampling for metrics whose exact computation would shuffle every posting leg."""
