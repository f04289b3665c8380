"""Entities as data, the staging, gate and retention steps, whole cycles and ready-made jobs over a warehouse folder."""
