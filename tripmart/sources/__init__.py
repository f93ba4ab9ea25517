"""Inputs: file sets read as lines or typed CSV, and message topics."""
