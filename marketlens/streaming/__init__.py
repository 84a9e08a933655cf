"""Running metrics maintained from tables that arrive as streams."""
