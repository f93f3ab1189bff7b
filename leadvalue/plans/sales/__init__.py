"""Preparation, commission-based pricing and reporting for the supplier's synthetic sales."""
