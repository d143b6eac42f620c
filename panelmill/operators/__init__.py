"""Generic DataFrame transformations for any panel, with column names passed as arguments."""
