"""Reading the input tables and writing / reading the exchanged file formats."""
