"""Jobs and ready-to-run analyses over a folder of tables."""
