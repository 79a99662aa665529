"""Sequences of user actions: funnels, state machines, and rules that change over time."""
