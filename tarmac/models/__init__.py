"""Spark ML models that train on flights before a cutoff date and score the rest."""
