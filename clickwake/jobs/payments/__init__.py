"""Reconcile app and provider payments against each other and against orders."""
