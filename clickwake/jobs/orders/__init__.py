"""Jobs for order payment timeouts and joining orders to clicks."""
