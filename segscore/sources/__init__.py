"""Reading input tables, uploads and saved models, and publishing results."""
