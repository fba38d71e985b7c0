"""Utilities for reading feeds and safely writing folders and catalog tables."""
