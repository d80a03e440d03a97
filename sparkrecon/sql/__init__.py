"""SQL texts shipped with the library (read with importlib.resources)."""
