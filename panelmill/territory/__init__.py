"""Spatial analyses of municipal borders and the splits that changed them."""
